"""Counting sorted rows in a stream, wherever batches end."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import ngram_join


@pytest.mark.parametrize("seed", range(8))
def test_rows_of_repeated_shingles(monkeypatch, seed):
    monkeypatch.setattr(ngram_join, "LONG_RUN", 6)
    draw = np.random.default_rng(seed)
    keys = np.sort(np.concatenate([draw.integers(0, 60, 50), np.full(draw.integers(0, 30), draw.integers(0, 60))]))
    table = pa.record_batch([pa.array(keys), pa.array(np.arange(len(keys)))], names=["shingle", "doc"])
    cuts = [0, *sorted(draw.integers(0, len(keys), 6).tolist()), len(keys)]
    rows = [row for batch in ngram_join.repeated_shingles(table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
            for row in batch.to_pylist()]
    counts, ends = Counter(keys.tolist()), {int(keys[0]), int(keys[-1])}
    expected = [(i, min(counts[key], 6)) for i, key in enumerate(keys.tolist()) if counts[key] > 1 or key in ends]
    assert [(row["doc"], row["count"]) for row in rows] == expected
    assert {row["shingle"] for row in rows if row["edge"]} == ends


def test_no_rows():
    assert not list(ngram_join.repeated_shingles(iter(())))


def test_holders_of_a_shingle_share_one_hub_across_partitions(spark):
    order = ["shingle", "doc", "place"]
    rows = spark.range(3000).selectExpr("id % 3 as shingle", "id % 7 as place", "100 + id % 5 as n", "id div 3 as doc")
    met = (rows.repartitionByRange(16, *order).sortWithinPartitions(*order)
           .mapInArrow(ngram_join.rows_that_meet, "shingle bigint, place bigint, n bigint, doc bigint, hub bigint, hub_n bigint, hub_place bigint, edge boolean"))
    found = ngram_join.with_one_hub(met)
    assert found.select("doc", "hub").distinct().count() == 1000
    first = {row.shingle: (row.doc, row.n, row.place) for row in rows.filter("doc = 0").collect()}
    assert {tuple(row) for row in found.select("shingle", "hub", "hub_n", "hub_place").collect()} == {(k, *v) for k, v in first.items()}
