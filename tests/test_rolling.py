import datetime as dt
import random

import pandas as pd
import pytest

from tickwise.operators.rolling import rolling_metrics, rolling_metrics_by_ranges
from tickwise.session import new_work_dir


def brute_force(rows, n=5, min_obs=3):
    out = {}
    by_coin = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[4])):
        by_coin.setdefault(r[0], []).append(r)
    for coin, seq in by_coin.items():
        prices = []
        for r in seq:
            price = r[1]
            prev = prices[-1] if prices else None
            prices.append(price)
            window = prices[-n:]
            pct = None if prev is None or prev == 0 else (price - prev) / prev
            avg = sum(window) / len(window)
            vol = pd.Series(window).std(ddof=1) if len(window) >= min_obs else None
            out[(r[3], r[4])] = (pct, avg, vol)
    return out


@pytest.mark.parametrize("bucket_seconds, ranges", [(1, None), (7, None), (60, None), (100000, None), (None, 3), (None, 40)])
def test_bucketed_rolling_equals_brute_force(spark, bucket_seconds, ranges):
    rnd = random.Random(7)
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        coin = rnd.choice(["hot", "hot", "hot", "b", None])
        price = rnd.choice([0.0, 1.0, 2.5, 100.0, rnd.random() * 10])
        # arrival times with ties and gaps; (partition, offset) breaks ties
        ts = base + dt.timedelta(seconds=rnd.choice([i, i, i // 3, i + 30]))
        rows.append((coin, price, ts, i % 3, i))
    df = spark.createDataFrame(rows, "coin string, price double, broker_ts timestamp, partition int, offset bigint")
    found = (rolling_metrics(df, bucket_seconds=bucket_seconds) if bucket_seconds else
             rolling_metrics_by_ranges(df.unionAll(df.limit(50)), new_work_dir(spark, "rolling"), drop_copies=True, ranges=ranges))
    assert found.count() == len(rows)
    got = {(r.partition, r.offset): (r.pct_change, r.rolling_avg, r.volatility) for r in found.collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for k, (p, a, v) in want.items():
        gp, ga, gv = got[k]
        assert (p is None) == (gp is None) and (p is None or abs(p - gp) <= 1e-9 * max(1, abs(p)))
        assert abs(a - ga) <= 1e-9 * max(1, abs(a))
        assert (v is None) == (gv is None) and (v is None or abs(v - gv) <= 1e-9 * max(1, abs(v)))


def test_worked_example(spark):
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    prices = [100, 110, 99, 99, 120, 90, 108]
    other = [0.0, None, 5.0]
    rows = [("a", float(p), base + dt.timedelta(seconds=2 * i), 0, 2 * i) for i, p in enumerate(prices)]
    rows += [("z", p, base + dt.timedelta(seconds=2 * i + 1), 0, 2 * i + 1) for i, p in enumerate(other)]
    df = spark.createDataFrame(rows, "coin string, price double, broker_ts timestamp, partition int, offset bigint")
    res = {r.offset: r for r in rolling_metrics(df.where("price is not null"), bucket_seconds=3).collect()}
    a = [res[2 * i] for i in range(7)]
    assert [round(r.rolling_avg, 6) for r in a] == [100, 105, 103, 102, 105.6, 103.6, 103.2]
    assert [None if r.volatility is None else round(r.volatility, 6) for r in a] == [
        None, None, 6.082763, 5.354126, 9.289779, 11.588788, 11.344602]
    assert a[0].pct_change is None and round(a[1].pct_change, 6) == 0.1
    z = [res[1], res[5]]
    assert [r.pct_change for r in z] == [None, None]
    assert [r.rolling_avg for r in z] == [0.0, 2.5]


def test_hot_coin_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F
    # made-up ticks: one coin carries a third of 30,000 rows over one day
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    df = (spark.range(30_000)
          .select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                   .otherwise(F.concat(F.lit("c"), (F.col("id") % 50).cast("string"))).alias("coin"),
                  (F.col("id") % 97).cast("double").alias("price"),
                  (F.lit(base) + F.make_interval(secs=F.col("id") * 2)).alias("broker_ts"),
                  F.lit(0).alias("partition"), F.col("id").alias("offset")))
    out = rolling_metrics(df, drop_copies=True).withColumn("task", F.spark_partition_id())
    hot_tasks = out.where("coin = 'hot'").select("task").distinct().count()
    assert hot_tasks > 1
    assert out.count() == 30_000


def test_ranges_split_a_coin_that_crowds_into_one_moment(spark):
    # made-up ticks: nine tenths of them are one coin's, all within one hour, most in one second
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [("busy" if i % 10 else f"c{i % 70}", 1e9 if i == 5001 else 0.1, base + dt.timedelta(seconds=max(0, i - 15_000)), i % 3, i)
            for i in range(20_000)]
    df = spark.createDataFrame(rows, "coin string, price double, broker_ts timestamp, partition int, offset bigint")
    work = new_work_dir(spark, "rolling")
    found = rolling_metrics_by_ranges(df, work, ranges=16)
    sizes = [r["count"] for r in spark.read.parquet(f"{work}/ranges").groupBy("part").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * 20_000 / 16
    # The one wild price shows in the five ticks that hold it, then leaves no trace.
    assert found.where("volatility > 0").count() == 5
    assert found.where("rolling_avg > 0.2").count() == 5
