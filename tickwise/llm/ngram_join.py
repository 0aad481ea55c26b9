"""Finds documents whose sets of word n-grams are similar, exactly, by prefix filtering.

Two sets with a Jaccard similarity of 0.8 must share a shingle among the first
fifth of each, in any order common to all documents. The order here puts rare
shingles first, by exact counts over all documents. Shingles that one document alone
has can't make it meet another, so most documents are done once these fill their
prefix, whatever passages they share with others. Pairs that meet must also pass
bounds on their sizes (length filter), on what can still follow the shared
shingle (positional filter) and on how their shingles spread over hash ranges
(suffix filter). What is left is compared once, by the texts.

Groups of copies would make pairs by the square of their size. Equal sets are
therefore joined as one, and where many sets share a shingle, all are compared
with the one of the smallest id. Only sets which that leaves in different
groups are compared with each other, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.words import Words, mix, shingle_hashes, slices, split_words
from tickwise.session import new_work_dir

#: Shingles in at least so many documents count as equally frequent, so a task holds no more rows of one shingle.
LONG_RUN = 50_000
#: 64-bit words that hold a set's parities.
PARITY_WORDS = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _text_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingles; a shorter text is one shingle."""
    hashes, _ = shingle_hashes(words, size)
    for first, last in zip(words.firsts.tolist(), words.firsts[1:].tolist()):
        if last - first >= size:
            yield np.unique(hashes[first:last - size + 1])
        elif last > first:
            short = np.array([last - first], np.uint64)
            for word in words.hashes[first:last]:
                short = mix(short + word)
            yield short
        else:
            yield np.zeros(0, np.uint64)


def spread(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of equal hash ranges, about eight in each, at most 255."""
    bits = max(3, (len(shingles) // 8).bit_length())
    return np.minimum(255, np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of 512 equal hash ranges, set if an odd number of shingles falls in it.

    A shingle that only one of two sets has flips one bit, so sets differ in at least as many shingles as bits.
    """
    odd = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for shingles in _text_sets(split_words(part.column("text"), lower=True), size):
                    with np.errstate(over="ignore"):
                        rows.append((len(shingles), mix(shingles).sum(dtype=np.uint64).astype(np.int64),
                                     mix(shingles ^ _ODD).sum(dtype=np.uint64).astype(np.int64), spread(shingles), parities(shingles)))
                n, f1, f2, ranges, odd = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()),
                     pa.array(ranges, pa.binary()), pa.ListArray.from_arrays(np.arange(len(odd) + 1, dtype=np.int32) * PARITY_WORDS, np.concatenate(odd))],
                    names=["doc_id", "n", "f1", "f2", "ranges", "parities"])

    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_text_sets(split_words(part.column("text"), lower=True), size))
                owner = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), part.column("doc_id").take(owner)],
                                                 names=["shingle", "doc"])

    return run


def repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (shingle, doc): the rows of shingles found more than once, with their number up to ``LONG_RUN``.

    A run may go on in the neighbouring partition, so the first and last shingle of a
    partition are kept whatever their number, at least one of their rows marked as ``edge``.
    """
    held: pa.RecordBatch | None = None
    opening = long = None

    def close(rows: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        keys = rows.column("shingle").to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        counts = np.minimum(np.repeat(sizes, sizes), LONG_RUN)
        if long is not None:
            counts[keys == long] = LONG_RUN
        edge = (keys == opening) | (last & (keys == keys[-1]))
        keep = (counts > 1) | edge
        own = rows.filter(pa.array(keep))
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(counts[keep]), pa.array(edge[keep])],
                                          names=["shingle", "doc", "count", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # The last run of a batch may go on in the next one, so it waits for it.
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = rows.column("shingle").to_numpy()
        opening = keys[0] if opening is None else opening
        tail = int(np.searchsorted(keys, keys[-1]))
        if tail:
            yield close(rows.slice(0, tail), False)
        held = rows.slice(tail)
        if held.num_rows > LONG_RUN or keys[-1] == long and held.num_rows > 1:
            # Its number is settled: pass all but one row on.
            long = keys[-1]
            yield close(held.slice(0, held.num_rows - 1), False)
            held = held.slice(held.num_rows - 1)
    if held is not None:
        yield close(held, True)


def _prefixes(rows: DataFrame, signatures: DataFrame, size: int, folder: str) -> DataFrame:
    """The rarest fifth of each document's shingles, without those that no other document has: ``shingle, place, n, doc``."""
    spark = rows.sparkSession
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.mapInArrow(_shingles(size), f"shingle bigint, doc {kind}")
     .repartitionByRange("shingle", "doc").sortWithinPartitions("shingle", "doc")
     .mapInArrow(repeated_shingles, f"shingle bigint, doc {kind}, count bigint, edge boolean").write.parquet(folder))
    repeated = spark.read.parquet(folder)
    # At most two shingles a partition: their number must be the same wherever they lie.
    edges = repeated.filter("edge").groupBy("shingle").agg(F.max("count").alias("known"))
    common = (repeated.join(F.broadcast(edges), "shingle", "left")
              .groupBy(F.col("doc").alias("doc_id")).agg(F.array_sort(F.collect_list(F.struct(F.coalesce("known", "count").alias("count"), "shingle"))).alias("common")))
    alone = F.col("n") - F.size("common")
    prefix = F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1
    return (common.join(signatures.select("doc_id", "n"), "doc_id").withColumn("alone", alone).filter(prefix > F.col("alone"))
            .select("doc_id", "n", "alone", F.posexplode(F.slice("common", F.lit(1), (prefix - F.col("alone")).cast("int"))).alias("i", "x"))
            .select("x.shingle", (F.col("alone") + F.col("i")).alias("place"), "n", F.col("doc_id").alias("doc")))


def rows_that_meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (shingle, place, n, doc): the rows of shingles found more than once, each with the first of its run.

    A run may go on in the neighbouring partition, so the first and last run of a partition are kept whatever their size.
    """
    held: pa.RecordBatch | None = None
    head = None
    opening = True

    def close(rows: pa.RecordBatch, last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal head, opening
        keys = rows.column("shingle").to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        first = np.repeat(starts, sizes)
        hub = rows.select(["doc", "n", "place"]).take(pa.array(first))
        hubs = [hub.column(i).to_numpy().copy() for i in range(3)]
        keep = np.repeat(sizes > 1, sizes)
        edge = np.zeros(len(keys), bool)
        if head is not None and head[0] == keys[0]:
            for column, value in zip(hubs, head[1:4]):
                column[:sizes[0]] = value
            keep[:sizes[0]] = True
            edge[:sizes[0]] = head[4]
        elif opening:
            edge[:sizes[0]] = True
        if last:
            edge[starts[-1]:] = True
        opening = False
        head = (keys[-1], *(column[-1] for column in hubs), bool(edge[-1]))
        keep |= edge
        own = rows.filter(pa.array(keep))
        yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(c[keep]) for c in hubs), pa.array(edge[keep])],
                                         names=["shingle", "place", "n", "doc", "hub", "hub_n", "hub_place", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # The last run of a batch may go on in the next one, so it waits for it.
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = rows.column("shingle").to_numpy()
        tail = int(np.searchsorted(keys, keys[-1]))
        if tail == 0 and len(keys) > 50_000:
            # One shingle fills the batch: pass it on, its first row being remembered.
            tail = len(keys) - 1
        if tail:
            yield from close(rows.slice(0, tail), False)
        held = rows.slice(tail)
    if held is not None:
        yield from close(held, True)


def with_one_hub(meetings: DataFrame) -> DataFrame:
    """The rows of ``rows_that_meet``, each with the very first of its shingle also where a run spans partitions."""
    hub = ["hub", "hub_place", "hub_n"]
    # At most two shingles a partition.
    firsts = meetings.filter("edge").groupBy("shingle").agg(F.min(F.struct(*hub)).alias("first"))
    return meetings.join(F.broadcast(firsts), "shingle", "left").select(
        "shingle", "place", "n", "doc", *(F.coalesce(f"first.{c}", c).alias(c) for c in hub))


def _may_link(a: str, b: str):
    """Length and positional filter for two sets that share the shingle at the given places."""
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    rest = F.least(n_a - F.col(f"{a}place"), n_b - F.col(f"{b}place"))
    return (5 * F.least(n_a, n_b) >= 4 * F.greatest(n_a, n_b)) & (9 * rest >= 4 * (n_a + n_b))


def _parities_alike(a: str, b: str):
    """Suffix filter that a join can apply itself, for sets of up to some hundred shingles."""
    bits = sum(F.bit_count(F.col(f"{a}parities")[i].bitwiseXOR(F.col(f"{b}parities")[i])) for i in range(PARITY_WORDS))
    return 9 * bits <= F.col(f"{a}n") + F.col(f"{b}n")


def _spreads_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix filter: sets differ at least by the sum of the differences of their counts per hash range."""
    for batch in batches:
        keep = []
        for x, y, n, m in zip(*(batch.column(c).to_pylist() for c in ("ranges", "other_ranges", "n", "other_n"))):
            p, q = np.frombuffer(x, np.uint8).astype(np.int64), np.frombuffer(y, np.uint8).astype(np.int64)
            if len(p) != len(q):
                # Sums of clipped counts are no bound, so clipped ones count as no difference.
                big, small = (p, q) if len(p) > len(q) else (q, p)
                parts = big.reshape(len(small), -1)
                sums = np.where((parts == 255).any(1) | (small == 255), small, parts.sum(1))
                p, q = sums, small
            keep.append(9 * int(np.abs(p - q).sum()) <= n + m)
        yield batch.select(["doc", "hub"]).filter(pa.array(keep, pa.bool_()))


def _compare(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _text_sets(split_words(part.column("text"), lower=True), size)
                keep = []
                for i, (own, hub) in enumerate(zip(sets, part.column("hub").to_pylist(), strict=True)):
                    if known[0] != hub:
                        other = split_words(part.column("hub_text").slice(i, 1), lower=True)
                        known = (hub, next(_text_sets(other, size)))
                    shared = len(np.intersect1d(own, known[1], assume_unique=True))
                    keep.append(9 * shared >= 4 * (len(own) + len(known[1])))
                yield part.select(["doc", "hub"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verify(pairs: DataFrame, signatures: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """The pairs (doc, hub) that are similar, as edges a, b."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    ranges = signatures.select(F.col("doc_id").alias("doc"), "n", "ranges")
    alike = (pairs.select("doc", "hub").distinct().join(ranges, "doc")
             .join(ranges.select(F.col("doc").alias("hub"), F.col("n").alias("other_n"), F.col("ranges").alias("other_ranges")), "hub")
             .mapInArrow(_spreads_alike, f"doc {kind}, hub {kind}").checkpoint())
    texts = rows.join(alike.select(F.explode(F.array("doc", "hub")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    own = alike.join(texts.select(F.col("doc_id").alias("doc"), "text"), "doc")
    both = own.join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return both.mapInArrow(_compare(size), f"doc {kind}, hub {kind}").select(F.col("doc").alias("a"), F.col("hub").alias("b"))


def similar_groups(docs: DataFrame, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct shingles of ``size`` words in lower case
    (A-Z); a text with fewer words is one shingle. Documents with a Jaccard
    similarity of 0.8 or more are linked, and ``component_id`` is the smallest id
    that links lead to. Texts without words, null ones among them, are linked with
    nothing. Ids must be unique and not null.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ngram-join")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(_signatures(size), f"doc_id {kind}, n bigint, f1 bigint, f2 bigint, ranges binary, parities array<bigint>").write.parquet(f"{work}/signatures")
    signatures = spark.read.parquet(f"{work}/signatures")

    same = ["n", "f1", "f2"]
    copied = (signatures.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    (signatures.select("doc_id", *same).join(copied, same).filter("doc_id != first")
     .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).write.parquet(f"{work}/copies"))
    copies = spark.read.parquet(f"{work}/copies")

    single = rows.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    # The smallest id comes first whatever the shingle, so members of a large group meet few different first holders.
    order = ["shingle", "doc", "place"]
    (_prefixes(single, signatures, size, f"{work}/repeated")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(rows_that_meet, f"shingle bigint, place bigint, n bigint, doc {kind}, hub {kind}, hub_n bigint, hub_place bigint, edge boolean")
     .write.parquet(f"{work}/meetings"))
    meetings = with_one_hub(spark.read.parquet(f"{work}/meetings"))

    stars = meetings.filter("doc != hub").filter(_may_link("", "hub_")).select("doc", "hub")
    links = _verify(stars, signatures, rows, size).checkpoint()
    groups = connected_components(links).checkpoint()

    def group_of(column: str) -> DataFrame:
        return groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))

    grouped = (meetings.join(group_of("doc"), "doc", "left").join(group_of("hub"), "hub", "left")
               .withColumn("doc_group", F.coalesce("doc_group", "doc")).withColumn("hub_group", F.coalesce("hub_group", "hub")))
    grouped = grouped.join(signatures.select(F.col("doc_id").alias("doc"), "parities"), "doc")
    apart = grouped.filter("doc_group != hub_group").select("shingle", "place", "n", "parities", "doc", "doc_group", "hub_group", "hub")
    rest = grouped.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("place", "n", "parities", "doc", "doc_group", "hub_group")))
    missed = (apart.join(rest, "shingle")
              .filter("doc_group != other_doc_group and other_doc != hub and (other_doc_group = other_hub_group or doc < other_doc)")
              .filter(_may_link("", "other_") & _parities_alike("", "other_")).select("doc", F.col("other_doc").alias("hub")))
    more = _verify(missed, signatures, rows, size)
    found = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more).unionAll(copies))
    return (signatures.select("doc_id", F.col("n").alias("n_shingles"))
            .join(found.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))
