"""Near-copies among embeddings against comparing all pairs, on vectors made up for the tests."""

import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm.neighbours import audited, near_copies


def by_comparing_all(vectors):
    """Links and smallest reachable id of every usable vector."""
    ids = [i for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)]
    width = max(len(vectors[i]) for i in ids)
    units = np.array([vectors[i] + [0.0] * (width - len(vectors[i])) for i in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    group = np.array(ids)
    while True:
        low = np.where(links, group[None, :], max(ids)).min(1)
        if (low == group).all():
            break
        group = low
    out = {i: (0, i, True) for i in vectors}
    return out | {i: (int(links[k].sum()) - 1, int(group[k]), bool(group[k] == i)) for k, i in enumerate(ids)}


def test_links_and_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    width, rows = 24, []

    def around(centre, spread, n):
        return [centre + spread * rng.standard_normal(width) * np.linalg.norm(centre) / np.sqrt(width) for _ in range(n)]

    rows += list(rng.standard_normal((500, width)))
    rows += around(rng.standard_normal(width), 0.05, 150)          # a dense group, one ball
    rows += around(rng.standard_normal(width), 0.30, 80)           # about as far apart as may link
    for _ in range(40):
        rows += around(rng.standard_normal(width), 0.2, 2)
    step = rng.standard_normal(width)                              # a chain whose ends do not link
    turn = rng.standard_normal(width)
    rows += [np.cos(a) * step / np.linalg.norm(step) + np.sin(a) * turn / np.linalg.norm(turn) for a in np.arange(0, 1.4, 0.2)]
    rows += [rows[3]] * 30                                         # copies
    vectors = {i: [float(x) for x in row] for i, row in zip(rng.permutation(5 * len(rows)).tolist(), rows)}
    odd = [None, [], [0.0] * width, [float("nan")] * width, [None] + [1.0] * (width - 1), [float("inf")] * width, [1.0, 2.0], [2.0, 4.0]]
    vectors |= {100_000 + i: v for i, v in enumerate(odd)}
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, id long").repartition(3)
    found = {row.vec_id: tuple(row)[1:] for row in near_copies(table).collect()}
    expected = by_comparing_all(vectors)
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _, _ in found.values()) >= 0.98 * sum(n for n, _, _ in expected.values())
    assert sum(found[i][1] != expected[i][1] for i in found) <= 0.01 * len(found)


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert {tuple(row) for row in near_copies(table).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert near_copies(table.limit(0)).count() == 0


def test_audited_vectors_are_those_of_the_smallest_hashes(spark):
    vectors = spark.range(5000).select("id", F.lit(b"x").alias("unit"))
    for count in (5000, 10):
        hashes = sorted((row[1], row[0]) for row in vectors.select("id", F.xxhash64("id")).filter(f"id < {count}").collect())
        found = [row.id for row in audited(vectors.filter(f"id < {count}"), count, 100).collect()]
        assert found == [i for _, i in hashes[:100]]


#: A session whose driver takes at most 3 MB from the tasks of a job, with vectors in many files.
SMALL_DRIVER = """
import sys
import numpy as np
from pyspark.sql import SparkSession
from tickwise.llm.neighbours import near_copies

conf = {"spark.master": "local[4]", "spark.ui.enabled": "false", "spark.driver.maxResultSize": "3m", "spark.checkpoint.dir": sys.argv[1],
        "spark.sql.shuffle.partitions": "8", "spark.sql.files.maxPartitionBytes": "1m"}
spark = SparkSession.builder.config(map=conf).getOrCreate()
make = lambda x: (x, [float(v) for v in np.random.default_rng(x // 2).standard_normal(128)])
rows = spark.sparkContext.parallelize(range(6_000), 16).map(make)
found = near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
assert found.filter("n_links = 1 and component_id = vec_id - vec_id % 2").count() == 6_000
"""


def test_vectors_are_not_gathered_on_the_driver(tmp_path):
    run = subprocess.run([sys.executable, "-c", SMALL_DRIVER, str(tmp_path)], capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-3000:]
