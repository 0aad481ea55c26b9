"""Packs token sequences of documents into training sequences of a fixed size.

Harmonic packing: a piece of between 1/(k+1) and 1/k of the capacity belongs to
class k, and every sequence of that class takes exactly k pieces. Which sequence
a piece goes to follows from its number within the class alone, so tasks number
their own pieces and only the counts per task and class are brought together.

Documents are cut so that their pieces fill their class: whole capacities first,
then heads of exactly 1/(k+1) of the capacity while the rest leaves a gap. The one
unfilled sequence of each class is taken apart at the end; those pieces hold less
than one capacity per class, however large the input, and are placed first-fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.llm.tokens import encoding, tokenizer_json
from tickwise.llm.words import slices
from tickwise.session import new_work_dir


def cut_lengths(tokens: int, capacity: int, slack: int) -> list[int]:
    """Lengths of a document's pieces, in order: a rest is cut until it falls short of its class by at most ``slack``."""
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest and capacity // (capacity // rest) - rest > slack:
        out.append(capacity // (capacity // rest + 1))
        rest -= out[-1]
    return out + [rest] * (rest > 0)


def _pieces(definition: str, capacity: int, end_id: int, slack: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        with encoding(definition) as encode:
            numbers = np.zeros(capacity + 1, np.int64)
            for batch in batches:
                for part in slices(batch, "text"):
                    rows, ids = [], []
                    for doc, own in enumerate(encode.encode_column(part.column("text"), end_id)):
                        start, raw = 0, own.tobytes()
                        for length in cut_lengths(len(own), capacity, slack):
                            k = capacity // length
                            piece = raw[4 * start:4 * (start + length)]
                            rows.append((doc, start, length, crc32(piece), len(own), k, numbers[k]))
                            if with_ids:
                                ids.append(piece)
                            numbers[k] += 1
                            start += length
                    table = np.array(rows, np.int64).reshape(-1, 7).T
                    columns = [part.column("doc_id").take(pa.array(table[0])), *map(pa.array, table[1:]),
                               pa.array(np.full(len(rows), task))]
                    if with_ids:
                        columns.append(pa.array(ids, pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_PIECE, *["ids"] * with_ids])

    return run


_PIECE = ["start", "length", "ids_crc32", "doc_tokens", "k", "number", "task"]


def _first_fit(capacity: int, first_id: int):
    def place(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        used, bins, offsets = np.zeros(len(pieces) + 1, np.int64), [], []
        opened = 0
        for length in pieces["length"]:
            at = int(np.argmax(used[:opened + 1] + length <= capacity))
            opened = max(opened, at + 1)
            bins.append(first_id + at)
            offsets.append(used[at])
            used[at] += length
        return pieces.assign(sequence_id=bins, offset=offsets)

    return place


def pack(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None, slack: int = 8,
         with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it comes from and where it lies.

    ``start, length`` give its place among the document's ``doc_tokens`` ids (the
    text's and ``end_id``), ``sequence_id, offset`` its place in a sequence of at
    most ``capacity`` ids, and ``ids_crc32`` a checksum of its ids as little-endian
    32-bit integers. ``with_ids`` adds the ids themselves in that form. A null or empty text
    has the end id alone. Rows without an id, or with the same one, are packed
    like others. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "packing")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{x} bigint" for x in _PIECE)
    run = _pieces(tokenizer_json(tokenizer), capacity, end_id, slack, with_ids)
    rows.mapInArrow(run, schema + ", ids binary" * with_ids).write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    counts = pieces.groupBy("k", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("k").orderBy("task")) - F.col("n")
    classes = {row["k"]: row["n"] for row in pieces.groupBy("k").agg(F.count("*").alias("n")).collect()}
    filled = {k: n // k for k, n in classes.items()}
    first_ids = dict(zip(filled, np.cumsum([0, *filled.values()]).tolist()))
    known = spark.createDataFrame([(k, filled[k], first_ids[k]) for k in classes], "k bigint, filled bigint, first_id bigint")
    bases = counts.withColumn("before", before).drop("n").join(F.broadcast(known), "k")
    # One short row per task and class: sent to all tasks, so that the ids are shuffled once only.
    placed = (pieces.join(F.broadcast(bases), ["k", "task"]).withColumn("number", F.col("number") + F.col("before"))
              .withColumn("bin", F.floor(F.col("number") / F.col("k"))))

    in_bin = Window.partitionBy("sequence_id").orderBy("number")
    ids = ["ids"] * with_ids
    out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *ids]
    full = (placed.filter("bin < filled").withColumn("sequence_id", F.col("first_id") + F.col("bin"))
            .withColumn("offset", F.sum("length").over(in_bin) - F.col("length")).select(out))
    loose = placed.filter("bin >= filled").select(*out[:5], *ids, F.lit(0).alias("together"))
    places = StructType([*loose.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    rest = loose.groupBy("together").applyInPandas(_first_fit(capacity, sum(filled.values())), places)
    return full.unionAll(rest.select(out))
