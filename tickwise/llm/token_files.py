"""Binary token files: each document's ids compressed alone, with a shared dictionary.

A dataset holds two tables. ``blocks`` has one row per block of neighbouring
documents: their compressed ids one after another in ``payload``, and an index of
ids, byte offsets and token counts, so that a short document is read without
decompressing its neighbours. ``dictionary`` has the zstandard dictionary, trained
on serialized ids of short documents, and its hash, which every block repeats.
Both are Parquet, so any storage that Spark writes to will do and a lost task is
simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwise.llm.tokens import encoder, encoding, tokenizer_json
from tickwise.llm.words import slices

#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 1 << 20
#: The dictionary is trained on at most this many documents of at most SAMPLE_CHARS characters, chosen by hash.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 4000
DICTIONARY_BYTES = 32 << 10
_BLOCK = ("task int, block int, dictionary_sha256 string, width int, doc_ids array<{}>, offsets array<int>, "
          "n_tokens array<bigint>, first_token bigint, payload binary")


def train_dictionary(docs: DataFrame, definition: str, end_id: int, width: int) -> bytes:
    """A dictionary from a bounded sample of short documents; empty when there are too few to train on."""
    short = docs.filter(F.length("text").between(1, SAMPLE_CHARS)).withColumn("hash", F.xxhash64("doc_id"))
    # The smallest hash of each residue: the driver gets one document a residue, whatever the number of tasks.
    picked = short.groupBy(F.pmod("hash", F.lit(SAMPLE_DOCS))).agg(F.min("hash").alias("hash")).select("hash")
    sample = short.join(picked, "hash", "left_semi").groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").collect()
    texts = pa.array([row["text"] for row in sample], pa.string())
    samples = [ids.astype(f"<u{width}").tobytes() for ids in encoder(definition).encode_column(texts, end_id)]
    if sum(map(len, samples)) < 8 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def _write(definition: str, end_id: int, width: int, dictionary: bytes, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block, seen = TaskContext.get().partitionId(), 0, 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name, ids, frames, sizes, held = sha256(dictionary).hexdigest(), [], [], [], 0

        def close() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).astype(np.int32)
            row = [task, block, name, width, ids, offsets, sizes, seen - sum(sizes), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

        with encoding(definition) as encode:
            for batch in batches:
                for part in slices(batch, "text"):
                    own_ids = part.column("doc_id").to_pylist()
                    for doc_id, own in zip(own_ids, encode.encode_column(part.column("text"), end_id), strict=True):
                        ids.append(doc_id)
                        frames.append(packer.compress(own.astype(f"<u{width}").tobytes()))
                        sizes.append(len(own))
                        seen += len(own)
                        held += len(frames[-1])
                        if held >= BLOCK_BYTES:
                            yield close()
                            block, ids, frames, sizes, held = block + 1, [], [], [], 0
        if ids:
            yield close()

    return run


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the ids of every document to ``path`` in ascending order of the id column.

    A null or empty text has the end id alone; documents without an id come
    first; rows that share an id are kept side by side, ordered by text.
    """
    from tokenizers import Tokenizer

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    definition = tokenizer_json(tokenizer)
    width = 2 if max(end_id, Tokenizer.from_str(definition).get_vocab_size()) < 1 << 16 else 4
    dictionary = train_dictionary(rows, definition, end_id, width)
    spark = docs.sparkSession
    spark.createDataFrame([(sha256(dictionary).hexdigest(), bytearray(dictionary))], "dictionary_sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    kind = rows.schema["doc_id"].dataType
    ddl = _BLOCK.format(kind.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(ddl))
    # Spark samples the columns it ranges by to the driver, so texts only take part in the sort.
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write(definition, end_id, width, dictionary, arrow), ddl)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _read(dictionary: bytes, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name = sha256(dictionary).hexdigest()
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != name:
                    raise ValueError("a block was written with another dictionary than the one beside it")
                payload, start, at = row["payload"], row["start"], row["offsets"]
                rows = []
                for doc_id, a, b, n in zip(row["doc_ids"], at, at[1:], row["n_tokens"]):
                    ids = np.frombuffer(unpacker.decompress(payload[a:b]), f"<u{row['width']}").astype("<u4")
                    if len(ids) != n:
                        raise ValueError(f"document {doc_id} has {len(ids)} ids; its index says {n}")
                    rows.append((doc_id, start, ids.tobytes()))
                    start += n
                    if len(rows) == 64:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before, and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    # One row per writing task, so this stays small whatever the number of documents.
    tasks = sorted((row["task"], row["n"]) for row in blocks.select("task", F.aggregate(
        "n_tokens", F.lit(0).cast("bigint"), lambda n, x: n + x).alias("n")).groupBy("task").agg(F.sum("n").alias("n")).collect())
    bases = np.cumsum([0, *(n for _, n in tasks)]).tolist()
    known = spark.createDataFrame([(task, base) for (task, _), base in zip(tasks, bases)], "task int, base bigint")
    placed = blocks.join(F.broadcast(known), "task").withColumn("start", F.col("base") + F.col("first_token"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    ddl = f"doc_id {kind}, start bigint, ids binary"
    return placed.drop("base", "first_token", "task", "block").mapInArrow(
        _read(dictionary, to_arrow_schema(StructType.fromDDL(ddl))), ddl)
