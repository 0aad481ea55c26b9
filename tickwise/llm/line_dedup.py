"""Drops lines that many documents share, without moving their texts.

Long lines are reduced to hashes with their document and position. The hashes
are range-partitioned and sorted by document and position, so each document's
first occurrence of a line is seen in one streaming pass. The result is one
compressed bitmap per document that loses lines, stored as the runs of lines it
keeps; texts are only cut when the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.skew import SALTS, salt_of
from tickwise.session import checkpoint_root

SPACES = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text_col: str) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def long_lines(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """One row per long line: its 128-bit key hash, document, position and the document's line count."""
    lines = docs.select(F.col(id_col).alias("doc_id"), lines_of(text_col).alias("lines")).filter("doc_id is not null")
    placed = F.filter(F.transform("lines", lambda line, at: F.struct(at.alias("pos"), line.alias("line"))),
                      lambda x: F.length(x["line"]) >= min_chars)
    key = line_key(F.col("at.line"))
    return (lines.select("doc_id", F.size("lines").alias("n_lines"), F.explode(placed).alias("at"))
            .select("doc_id", "n_lines", F.col("at.pos").alias("pos"), key.alias("key"))
            .filter(F.length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos", "n_lines"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document that loses lines: ``doc_id, n_lines, kept_runs``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the document with the largest
    id, there at every position. ``kept_runs`` lists the runs of kept lines as
    (start, length), from line 0 on. Documents that keep everything, have no
    text or have no id get no row; copies of a row count as one document.

    A line found in a large share of all documents is dealt by document over
    several ranges, and only counts per range are brought together.
    """
    checkpoint_root(docs.sparkSession)
    key = ["h1", "h2"]
    by_document = Window.partitionBy(*key, "slice").orderBy(F.desc("doc_id"), "pos")
    seen = (long_lines(docs, min_chars, id_col, text_col).withColumn("slice", salt_of("doc_id"))
            .repartitionByRange(*key, "slice")
            .withColumn("first", ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(by_document))).checkpoint())
    shared = (seen.filter("first").groupBy(*key).agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
              .filter(F.col("docs") >= min_docs)
              .select(*key, "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("slice")))
    dropped = seen.join(shared, [*key, "slice"]).filter("doc_id != keeper")
    cuts = F.concat(F.array(F.lit(-1)), F.array_sort("dropped"), F.array("n_lines"))
    runs = F.filter(F.zip_with(F.slice("cuts", 1, F.size("cuts") - 1), F.slice("cuts", 2, F.size("cuts") - 1),
                               lambda last, to: F.struct((last + 1).alias("start"), (to - last - 1).alias("length"))),
                    lambda run: run["length"] > 0)
    return (dropped.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_set("pos").alias("dropped"))
            .select("doc_id", "n_lines", cuts.alias("cuts")).select("doc_id", "n_lines", runs.alias("kept_runs")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with dropped lines cut from the text, plus ``n_lines`` and ``n_dropped`` (counts of lines)."""
    marks = bitmaps.select(F.col("doc_id").alias(id_col), F.col("kept_runs").alias("_runs"))
    lines = lines_of(text_col)
    kept = F.flatten(F.transform("_runs", lambda run: F.slice("_lines", run["start"] + 1, run["length"])))
    joined = docs.drop("n_lines", "n_dropped").join(marks.hint("shuffle_hash"), id_col, "left")
    return (joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), lines))
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.when(F.col("_runs").isNull(), F.lit(0)).otherwise(
                F.col("n_lines") - F.aggregate("_runs", F.lit(0), lambda n, run: n + run["length"])).cast("long"))
            .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .drop("_runs", "_lines"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops, plus ``n_lines`` and ``n_dropped``."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs, id_col, text_col), id_col, text_col)
