"""Finds benchmark passages inside documents, exactly and without comparing all pairs.

Every benchmark item is cut into windows of consecutive words. A document can
only hold a window if it holds the window's rarest shingle, so that shingle, by
its count over all documents, is the only one joined. What it points to is
checked against the window's length and position and then word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.line_dedup import LOWER, UPPER

#: Windows of items up to this number are sent to every task (under 100 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000
SHINGLE = 3
_SEPARATORS = "".join(chr(c) for c in (*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)))


def words_of(text_col: str) -> Column:
    """Words of a text in lower case (A-Z): runs of letters a-z, digits and characters beyond ASCII."""
    text = F.btrim(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), F.lit(_SEPARATORS))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1))


def benchmark_windows(items: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Every window of every item: ``item_id``, the window's 128-bit hash, its words and their number."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(text_col).alias("words")).filter(
        "item_id is not null and size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (words.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("window"))
            .select("item_id", F.xxhash64("window").alias("w1"), F.xxhash64(F.lit(1), "window").alias("w2"), "window",
                    F.size("window").alias("length")))


def shingles_of(words: str, size: int) -> Column:
    """Hash of the ``size`` words from each word on; one that would pass the end is null-padded."""
    return F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(F.col(words), at + k) for k in range(1, size))))


def document_shingles(docs: DataFrame, sizes: list[int], *others: str) -> DataFrame:
    """One row per document word and shingle size: ``doc_id, n_words, size, at, shingle`` and the columns ``others``."""
    # Hashes are made before the rows are spread: otherwise each row would carry all words of its document.
    # The outer form keeps Spark from adding a filter on the hashes, which would split the text anew for every word; joins drop its null rows.
    parts = [docs.select("doc_id", F.size("words").alias("n_words"), F.lit(size).alias("size"),
                         shingles_of("words", size).alias("shingles"), *others)
             .select("doc_id", "n_words", "size", F.posexplode_outer("shingles").alias("at", "shingle"), *others) for size in sizes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def _is_window(start: Column, length: Column, w1: Column, w2: Column) -> Column:
    """Whether the ``length`` words from ``start`` on are those of the window."""
    own = F.slice("words", F.greatest(start, F.lit(0)) + 1, length)
    return (F.xxhash64(own) == w1) & (F.xxhash64(F.lit(1), own) == w2)


def hits_where_read(texts: DataFrame, anchors: DataFrame, sizes: list[int]) -> DataFrame:
    """Per row of ``texts`` its ``doc_id, n_words`` and ``hits``, the windows found there; ``anchors`` go to every task.

    Windows are checked in the task that reads the document, so texts are not shuffled. Rows without an id have no hits.
    """
    # The words are only pointed to while shingles are spread, joined and checked in one generated loop: keep shuffles out of it.
    words = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of("text").alias("words"))
    start, length = F.col("at") - F.col("offset"), F.col("length")
    found = (F.col("doc_id").isNotNull() & (start >= 0) & (start + length <= F.col("n_words"))
             & _is_window(start, length, F.col("w1"), F.col("w2")))
    return (document_shingles(words, sizes, "row", "words").join(F.broadcast(anchors), ["size", "shingle"], "left")
            # A document's first word stays without a window too, for the count of words.
            .filter(found | (F.coalesce("at", F.lit(0)) == 0))
            .select("doc_id", "row", "n_words", F.when(found, F.struct(start.alias("start"), "length", "w1", "w2")).alias("hit"))
            .groupBy("doc_id", "row").agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits")).drop("row"))


def hits_by_shuffle(texts: DataFrame, anchors: DataFrame, sizes: list[int]) -> DataFrame:
    """As :func:`hits_where_read`, for more anchors than fit in a task: documents are joined with the places to check."""
    start = F.col("at") - F.col("offset")
    words = texts.select("doc_id", words_of("text").alias("words"))
    candidates = (document_shingles(words, sizes).join(anchors, ["size", "shingle"])
                  .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                  .groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length", "w1", "w2")).alias("maybe")))
    hits = F.filter("maybe", lambda x: _is_window(x["start"], x["length"], x["w1"], x["w2"]))
    return (texts.join(candidates.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "maybe", words_of("text").alias("words"))
            .select("doc_id", F.size("words").alias("n_words"), F.when(F.col("maybe").isNotNull(), hits).alias("hits")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items, contaminated``.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. ``n_hit`` counts the document's words inside any occurrence of a
    window, ``items`` lists the items whose windows occur, and a document is
    contaminated when at least ``min_percent`` of its words are hit. Null texts
    have no words, items without an id are left out, and an empty item table
    hits nothing. Rows with the same id give one row, with the largest counts.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    words = texts.select("doc_id", words_of("text").alias("words"))
    found = benchmark_windows(items, window, item_id_col, item_text_col)
    windows = found.groupBy("w1", "w2").agg(F.first("window").alias("window"), F.first("length").alias("length"), F.count("*").alias("n"))
    stats = windows.agg(F.sum("n").alias("n"), F.collect_set(F.least("length", F.lit(SHINGLE))).alias("sizes")).first()
    few = (stats["n"] or 0) <= BROADCAST_WINDOWS
    small = F.broadcast if few else (lambda frame: frame)
    sizes = sorted(stats["sizes"]) or [SHINGLE]

    size = F.least("length", F.lit(SHINGLE))
    inside = None
    for k in sizes:
        part = windows.filter(size == k).select(
            "w1", "w2", "length", F.posexplode(F.slice(shingles_of("window", k), F.lit(1), F.col("length") - k + 1))
            .alias("offset", "shingle")).withColumn("size", F.lit(k))
        inside = part if inside is None else inside.unionAll(part)
    key = ["size", "shingle"]
    counts = (document_shingles(words, sizes).select(*key).join(small(inside.select(*key).distinct()), key)
              .groupBy(*key).agg(F.count("*").alias("uses")))
    rarest = F.min_by(F.struct(*key, "offset"), F.struct(F.coalesce("uses", F.lit(0)), "shingle", "offset"))
    anchors = (inside.join(counts, key, "left").groupBy("w1", "w2", "length").agg(rarest.alias("anchor"))
               .select("w1", "w2", "length", "anchor.*"))

    covered = F.flatten(F.transform("hits", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    checked = (hits_where_read if few else hits_by_shuffle)(texts, anchors, sizes).select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda x: F.struct(x["w1"].alias("w1"), x["w2"].alias("w2")))).alias("own"))
    named = (checked.select("doc_id", "n_words", "n_hit", F.explode_outer("own").alias("own"))
             .select("doc_id", "n_words", "n_hit", "own.*")
             .join(small(found.select("w1", "w2", "item_id").distinct()), ["w1", "w2"], "left"))
    return (named.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("n_hit").alias("n_hit"),
                                        F.collect_set("item_id").alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))))
