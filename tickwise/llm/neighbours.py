"""Groups near-copies among embeddings by a neighbour graph that improves itself.

A dense group of near-copies would make pairs by the square of its size, so
vectors are first gathered in balls: all within half the linking angle of a centre
link with each other for certain, and are only counted. Centres then look for
neighbours. They start with lists from sorted random projections, and in each
round the neighbours of a vector are introduced to each other. A list whose last
entry may still be close enough to link is full too early and is doubled. Pairs of
balls that may touch are finally compared in blocks, in double precision.

How many links this finds is measured against comparing a bounded sample of
vectors with all others; below the wanted recall the search goes on with longer lists.

Lists, blocks and repeated lookups hold far more than Spark estimates from the rows they
are made of. Their joins are therefore always shuffled: a broadcast would gather them on
the driver first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.skew import salted_lookup
from tickwise.session import new_work_dir, stored

#: Vectors compared with all others to measure recall.
AUDITED = 1000
#: Projections to sort by, rows compared with each other in that order, and sets of hash bits that gather balls.
ORDERS, WINDOW, HASHES = 4, 256, 8
MOST_ROUNDS = 12
#: Members of one vector's neighbourhood that are introduced to each other at once, and vectors in a block.
TOGETHER, BLOCK = 64, 256
_CODE = np.int8


def _shuffled(rows: DataFrame) -> DataFrame:
    """``rows``, to be joined without a broadcast whatever their estimated size."""
    return rows.hint("merge")


def _matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _planes(width: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((width, count))


def _signs(units: np.ndarray, seed: int, bits: int) -> np.ndarray:
    """The sides of ``bits`` random planes that each vector lies on, as one number; the first plane counts most."""
    sides = units @ _planes(units.shape[1], bits, seed) > 0
    return (sides * (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))).sum(1, dtype=np.int64)


def _normalise(width: int, bits: int):
    """Vectors of length one, their short codes, hash keys and places in the sorted projections."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, width))
            for row, values in zip(rows, batch.column("embedding").to_pylist()):
                row[:len(values)] = values
            rows /= np.abs(rows).max(1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            codes = np.rint(rows * (127 / np.abs(rows).max(1, keepdims=True))).astype(_CODE)
            keys = np.stack([_signs(rows, 100 + i, bits) for i in range(HASHES)], 1)
            places = np.stack([_signs(rows, 200 + i, 60) for i in range(ORDERS)], 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(rows), _binary(codes), pa.array(keys.tolist(), pa.list_(pa.int64())),
                                              pa.array(places.tolist(), pa.list_(pa.int64()))], names=["id", "unit", "code", "keys", "places"])

    return run


def _close(least: float):
    """Rows whose vector and centre have at least this cosine."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.einsum("ij,ij->i", _matrix(batch.column("unit")), _matrix(batch.column("centre_unit"))) if batch.num_rows else []
            yield batch.append_column("cosine", pa.array(cosine, pa.float64())).drop_columns(["unit", "centre_unit"]).filter(
                pa.array(np.asarray(cosine) >= least, pa.bool_()))

    return run


def gather_balls(vectors: DataFrame, half: float, work: str) -> DataFrame:
    """``id, centre, cosine`` with the cosine between them at least ``half``.

    Vectors that share hash bits propose the centre that most of them have already;
    a vector takes it if it is near enough. A dense group thereby settles on few centres.
    """
    keys = vectors.select("id", F.posexplode("keys").alias("hash", "key"))
    shared = keys.groupBy("hash", "key").agg(F.count("*").alias("n")).filter("n > 1").select(F.struct("hash", "key").alias("at"))
    keys = stored(salted_lookup(keys.select("id", F.struct("hash", "key").alias("at")), _shuffled(shared.withColumn("met", F.lit(True))), "at", "id")
                  .filter("met").select("id", "at"), f"{work}/keys")
    balls = vectors.select("id", F.col("id").alias("centre"), F.lit(1.0).cast("double").alias("cosine"), F.lit(1).cast("long").alias("size"))
    units = vectors.select("id", "unit")
    for step in range(5):
        held = keys.join(_shuffled(balls.select("id", F.struct("size", (-F.col("centre")).alias("minus")).alias("own"))), "id")
        best = held.groupBy("at").agg(F.max("own").alias("best"))
        offers = salted_lookup(held, _shuffled(best), "at", "id").filter("best > own").select("id", "best").distinct()
        wanted = units.select(F.col("id").alias("centre"), F.col("unit").alias("centre_unit")).join(
            _shuffled(offers.select((-F.col("best.minus")).alias("centre")).distinct()), "centre", "left_semi")
        tried = (salted_lookup(offers.withColumn("centre", -F.col("best.minus")), _shuffled(wanted), "centre", "id")
                 .join(_shuffled(units), "id").select("id", "centre", F.col("best.size").alias("size"), "unit", "centre_unit"))
        near = tried.mapInArrow(_close(half), "id bigint, centre bigint, size bigint, cosine double")
        taken = near.groupBy("id").agg(F.max(F.struct("size", (-F.col("centre")).alias("minus"), "cosine")).alias("new"))
        moved = stored(balls.join(_shuffled(taken), "id", "left").select(
            "id", F.coalesce(-F.col("new.minus"), "centre").alias("centre"), F.coalesce("new.cosine", "cosine").alias("cosine"),
            F.col("new").isNotNull().alias("changed")), f"{work}/balls{step}")
        sizes = moved.groupBy("centre").agg(F.count("*").alias("size"))
        balls = salted_lookup(moved, _shuffled(sizes.filter("size > 1")), "centre", "id").withColumn("size", F.coalesce("size", F.lit(1).cast("long")))
        if moved.filter("changed").isEmpty():
            break
    return balls.select("id", "centre", "cosine")


def _cosines(codes: np.ndarray) -> np.ndarray:
    """All cosines within each group of codes; equal for (a, b) and (b, a)."""
    values = codes.astype(np.float32)
    norms = np.sqrt((values * values).sum(-1))
    norms[norms == 0] = 1
    return (values @ values.swapaxes(-1, -2)) / (norms[..., :, None] * norms[..., None, :])


def _first_lists(size: int):
    """From rows sorted by a projection: each one's nearest within overlapping windows."""
    def near(rows: pa.Table) -> pa.RecordBatch:
        ids, cosines = rows.column("id").to_numpy(), _cosines(_matrix(rows.column("code"), _CODE))
        np.fill_diagonal(cosines, -2)
        k = min(size, len(ids) - 1)
        best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k)), pa.array(ids[best].ravel()),
                                           pa.array(np.take_along_axis(cosines, best, 1).ravel().astype(np.float32))], names=["id", "other", "cosine"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            while held.num_rows > WINDOW:
                yield near(held.slice(0, WINDOW))
                held = held.slice(WINDOW // 2)
        if held is not None and held.num_rows > 1:
            yield near(held)

    return run


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by the vector they surround: pairs of them that improve one's list.

    Very large neighbourhoods are taken in parts; the parts differ from round to round.
    """
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        around, ids = rows.column("around").to_numpy(), rows.column("id").to_numpy()
        fresh, last = rows.column("fresh").to_numpy(), rows.column("last").to_numpy()
        codes = _matrix(rows.column("code"), _CODE)
        starts = np.flatnonzero(np.append(True, around[1:] != around[:-1]))
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
        group = np.cumsum(place % TOGETHER == 0) - 1
        slots = np.full((group[-1] + 1, TOGETHER), -1)
        slots[group, place % TOGETHER] = np.arange(len(ids))
        found = []
        for at in range(0, len(slots), 256):
            part = slots[at:at + 256]
            part = part[:, :int((part >= 0).sum(1).max())]
            there = part >= 0
            use = there[:, :, None] & there[:, None, :] & (fresh[part][:, :, None] | fresh[part][:, None, :])
            cosines = _cosines(codes[part])
            g, a, b = np.nonzero(use & (cosines > last[part][:, :, None]) & (ids[part][:, :, None] != ids[part][:, None, :]))
            found.append(np.rec.fromarrays([ids[part[g, a]], ids[part[g, b]], cosines[g, a, b]], names="id,other,cosine"))
        all_found = np.unique(np.concatenate(found))
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(all_found[c])) for c in ("id", "other", "cosine")],
                                          names=["id", "other", "cosine"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        around = held.column("around").to_numpy()
        tail = int(np.searchsorted(around, around[-1])) or (len(around) if len(around) > 20_000 else 0)
        if tail:
            yield pairs(held.slice(0, tail).combine_chunks())
            held = held.slice(tail) if tail < held.num_rows else None
    if held is not None:
        yield pairs(held.combine_chunks())


def neighbour_lists(centres: DataFrame, size: int, work: str) -> DataFrame:
    """``id, near``: for every centre its nearest others as (cosine, other), at least all that its ``reach`` covers.

    ``centres`` holds ``id, code, places`` and ``reach``, the least cosine at which another centre matters.
    """
    order = (centres.select("id", "code", F.posexplode("places").alias("tree", "place")))
    windows = (order.repartitionByRange("tree", "place", "id").sortWithinPartitions("tree", "place", "id").select("id", "code")
               .mapInArrow(_first_lists(size), "id bigint, other bigint, cosine float")
               # Where one order ends and the next begins, a window can hold a vector twice.
               .filter("id != other"))
    found = windows.groupBy("id").agg(F.collect_set(F.struct("cosine", "other")).alias("found"))
    base = centres.select("id", "reach")
    lists = base.withColumns({"near": F.array().cast("array<struct<cosine:float,other:bigint>>"), "size": F.lit(size)})

    def merged(lists: DataFrame, found: DataFrame, path: str) -> DataFrame:
        both = F.array_distinct(F.concat("near", F.coalesce("found", F.array().cast("array<struct<cosine:float,other:bigint>>"))))
        top = lists.join(_shuffled(found), "id", "left").withColumn("top", F.slice(F.sort_array(both, asc=False), 1, F.col("size")))
        # A full list whose last entry is still within reach may leave out others that are.
        full = (F.size("top") == F.col("size")) & (F.element_at("top", -1)["cosine"] >= F.col("reach"))
        return stored(top.select("id", "reach", F.col("top").alias("near"), F.array_except("top", "near").alias("fresh"), full.alias("full"),
                                 F.when(full, F.col("size") * 2).otherwise(F.col("size")).alias("size")), path)

    lists = merged(lists, found, f"{work}/lists0")
    total = centres.count()
    for step in range(1, MOST_ROUNDS + 1):
        new, full = lists.agg(F.sum(F.size("fresh")), F.count_if("full")).first()
        if not full and (new or 0) <= 0.002 * size * total:
            break
        edges = lists.select("id", F.explode("near").alias("x"), "fresh", "full").select(
            "id", F.col("x.other").alias("other"), (F.array_contains("fresh", F.col("x")) | F.col("full")).alias("fresh"))
        around = edges.select(F.col("id").alias("around"), F.col("other").alias("id"), "fresh").unionAll(
            edges.select(F.col("other").alias("around"), "id", "fresh")).groupBy("around", "id").agg(F.max("fresh").alias("fresh"))
        last = F.when(F.size("near") < F.col("size"), F.lit(-1.0)).otherwise(F.element_at("near", -1)["cosine"]).cast("float")
        own = centres.select("id", "code").join(_shuffled(lists.select("id", last.alias("last"))), "id")
        rows = around.join(_shuffled(own), "id")
        mixed = F.xxhash64("id", F.lit(step))
        pairs = (rows.withColumn("mix", mixed).repartitionByRange("around", "mix").sortWithinPartitions("around", "mix").drop("mix")
                 .select("around", "id", "fresh", "code", "last").mapInArrow(_introduce, "id bigint, other bigint, cosine float"))
        found = pairs.groupBy("id").agg(F.collect_set(F.struct("cosine", "other")).alias("found"))
        lists = merged(lists.select("id", "reach", "near", "size"), found, f"{work}/lists{step}")
    return lists.select("id", "near")


def _count_links(least: float):
    """Per vector of a block the number of links with another block's vectors, if there are any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for ball, other, ids, units, other_ids, others in zip(*(batch.column(c).to_pylist() for c in (
                    "ball", "other_ball", "ids", "units", "other_ids", "other_units"))):
                links = (np.stack([np.frombuffer(x) for x in units]) @ np.stack([np.frombuffer(x) for x in others]).T) >= least
                for own, counts in ((ids, links.sum(1)), (other_ids, links.sum(0))):
                    some = np.flatnonzero(counts)
                    out[0] += [own[i] for i in some]
                    out[1] += counts[some].tolist()
                    out[2] += [ball] * len(some)
                    out[3] += [other] * len(some)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], names=["id", "links", "ball", "other_ball"])

    return run


def _links(vectors: DataFrame, balls: DataFrame, lists: DataFrame, centres: DataFrame, least: float) -> DataFrame:
    """``id, links, ball, other_ball`` for links between balls."""
    near = lists.select("id", F.explode("near").alias("x")).select(F.least("id", "x.other").alias("ball"), F.greatest("id", "x.other").alias("other_ball"),
                                                                   "x.cosine").distinct()
    spans = centres.select("id", "radius")
    # Codes round the cosine, so a little more is let through than can link.
    touching = (near.join(_shuffled(spans.select(F.col("id").alias("ball"), F.col("radius").alias("r"))), "ball")
                .join(_shuffled(spans.select(F.col("id").alias("other_ball"), F.col("radius").alias("s"))), "other_ball")
                .filter(F.col("cosine") >= F.cos(F.least(F.lit(math.pi), F.lit(math.acos(least)) + F.col("r") + F.col("s"))) - 0.03)
                .select("ball", "other_ball").distinct())
    members = balls.join(_shuffled(vectors.select("id", "unit")), "id")
    sizes = balls.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (salted_lookup(members, _shuffled(sizes.filter("blocks > 1")), "centre", "id")
              .groupBy("centre", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).alias("block"))
              .agg(F.collect_list("id").alias("ids"), F.collect_list("unit").alias("units")).drop("block"))
    others = blocks.select(F.col("centre").alias("other_ball"), F.col("ids").alias("other_ids"), F.col("units").alias("other_units"))
    pairs = touching.join(_shuffled(blocks.withColumnRenamed("centre", "ball")), "ball").join(_shuffled(others), "other_ball")
    return pairs.mapInArrow(_count_links(least), "id bigint, links bigint, ball bigint, other_ball bigint")


def audited(vectors: DataFrame, count: int, most: int = AUDITED) -> DataFrame:
    """``id, unit`` of the ``most`` vectors with the smallest hashes, out of about ``count``.

    Each task would offer as many as are wanted in all, so hashes too large to be
    among them are left out first: what tasks hand over does not grow with their number.
    """
    bound = min((1 << 63) - 1, (3 * most << 64) // (2 * count) - (1 << 63))
    return vectors.select("id", "unit").filter(F.xxhash64("id") <= F.lit(bound)).orderBy(F.xxhash64("id"), "id").limit(most)


def _count_against(sample: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += int(((_matrix(batch.column("unit")) @ sample.T) >= least).sum()) if batch.num_rows else 0
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64())], names=["links"])

    return run


def near_copies(embeddings: DataFrame, least: float = 0.9, list_size: int = 10, recall: float = 0.98, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """Per vector ``vec_id, n_links, component_id, kept``.

    Vectors with a cosine of ``least`` or more are linked; ``n_links`` counts a
    vector's links, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks that one. Every link counted is real; of all links, at least
    ``recall`` are found on a sample of up to 1,000 vectors, or the search is
    repeated with longer lists, up to three times.

    Vectors that are null or zero, or hold a null, NaN or infinite value, link with
    nothing. Shorter vectors count as padded with zeros. Ids are whole numbers, unique and not null.
    """
    spark = embeddings.sparkSession
    work = new_work_dir(spark, "neighbours")
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    good = rows.filter(F.coalesce(usable, F.lit(False)))
    count, width = good.agg(F.count("*"), F.max(F.size("embedding"))).first()
    alone = rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    bits = min(60, count.bit_length() + 2)
    vectors = stored(good.mapInArrow(_normalise(width, bits), "id bigint, unit binary, code binary, keys array<bigint>, places array<bigint>"),
                     f"{work}/vectors")

    # Two vectors within half the angle of a centre are within the whole angle of each other; the margin covers rounding.
    half = math.cos(math.acos(least) / 2) + 1e-9
    balls = stored(gather_balls(vectors, half, work), f"{work}/balls")
    spans = balls.groupBy("centre").agg(F.acos(F.least(F.lit(1.0), F.min("cosine"))).alias("radius"), F.count("*").alias("members"))
    widest = spans.agg(F.max("radius")).first()[0]
    reach = F.cos(F.least(F.lit(math.pi), F.lit(math.acos(least) + widest) + F.col("radius"))) - 0.03
    centres = stored(vectors.select("id", "code", "places").join(_shuffled(spans.withColumnRenamed("centre", "id")), "id")
                     .withColumn("reach", reach), f"{work}/centres")

    sample = stored(audited(vectors, count), f"{work}/sample")
    tested = sample.collect()
    matrix = np.stack([np.frombuffer(row.unit) for row in tested])
    true = vectors.select("unit").mapInArrow(_count_against(matrix, least), "links bigint").agg(F.sum("links")).first()[0]
    true -= int((np.einsum("ij,ij->i", matrix, matrix) >= least).sum())
    for attempt in range(4):
        own = f"{work}/search{attempt}"
        lists = neighbour_lists(centres, list_size << attempt, own)
        links = stored(_links(vectors, balls, lists, centres, least), f"{own}/links")
        outside = links.groupBy("id").agg(F.sum("links").alias("outside"))
        inside = salted_lookup(balls.select("id", "centre"), _shuffled(spans.select("centre", "members").filter("members > 1")), "centre", "id")
        counted = stored(inside.join(_shuffled(outside), "id", "left").select(
            "id", "centre", (F.coalesce("members", F.lit(1)) - 1 + F.coalesce("outside", F.lit(0))).alias("n_links")), f"{own}/counted")
        found = counted.join(F.broadcast(sample.select("id")), "id", "left_semi").agg(F.sum("n_links")).first()[0]
        if found >= recall * true:
            break
    groups = connected_components(links.select(F.col("ball").alias("a"), F.col("other_ball").alias("b")).distinct())
    group_of = counted.select("centre").distinct().join(_shuffled(groups.withColumnRenamed("node", "centre")), "centre", "left").select(
        "centre", F.coalesce("component", "centre").alias("group"))
    firsts = counted.groupBy("centre").agg(F.min("id").alias("first")).join(_shuffled(group_of), "centre")
    least_id = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    names = firsts.select("centre", "group").join(_shuffled(least_id), "group").select("centre", "component_id").join(
        _shuffled(spans.select("centre", "members")), "centre")
    linked = salted_lookup(counted, _shuffled(names.select("centre", "component_id")), "centre", "id").select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    return linked.unionAll(alone.join(_shuffled(vectors.select(F.col("id").alias("vec_id"))), "vec_id", "left_anti"))
