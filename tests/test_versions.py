"""Versioned tables: replaced parts, failed changes, and retention with reads that stay open."""
import datetime as dt

import pytest

from tickwise.session import new_work_dir
from tickwise.sources.versions import VersionedTable

UTC = dt.timezone.utc


def rows_of(table, **kw):
    return sorted(tuple(row) for row in table.read(**kw).collect())


def test_parts_are_replaced_and_old_versions_stay_readable(spark):
    table = VersionedTable(spark, new_work_dir(spark, "versions"), "day string, n int")
    assert table.latest() is None and rows_of(table) == []

    def put(*rows):
        table.replace_parts(spark.createDataFrame(rows, "day string, n int"), "day")

    put(("a", 1), ("b", 1), (None, 1))
    put(("b", 2), ("c", 2))
    assert rows_of(table, parts=["b"]) == [("b", 2)]
    assert {("a", 1), ("b", 2), ("c", 2), (None, 1)} == {tuple(row) for row in table.read().collect()}
    assert ("b", 1) in {tuple(row) for row in table.read(version=1).collect()}


def test_a_change_without_its_record_is_never_read(spark, monkeypatch):
    path = new_work_dir(spark, "versions")
    table = VersionedTable(spark, path, "day string, n int")
    table.replace_parts(spark.createDataFrame([("a", 1)], "day string, n int"), "day")
    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", lambda versions: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            table.replace_parts(spark.createDataFrame([("a", 2)], "day string, n int"), "day")
    again = VersionedTable(spark, path, "day string, n int")
    assert rows_of(again) == [("a", 1)]
    again.replace_parts(spark.createDataFrame([("a", 3)], "day string, n int"), "day")
    assert rows_of(again) == [("a", 3)]


def test_retention_keeps_the_newest_and_what_open_reads_use(spark):
    day = [dt.datetime(2025, 6, d, tzinfo=UTC) for d in range(1, 7)]
    path = new_work_dir(spark, "versions")
    table = VersionedTable(spark, path, "n int")
    table.replace_all_at(spark.createDataFrame([(1, day[0]), (2, day[1]), (2, day[1]), (3, day[2]), (4, day[3]), (9, None)],
                                               "n int, at timestamp"), "at")
    reads = spark.createDataFrame([(day[1], None), (day[0] - dt.timedelta(1), None), (day[2], day[3]),
                                   (day[2] - dt.timedelta(microseconds=1), None), (day[5], day[5])], "opened_at timestamp, closed_at timestamp")
    assert [tuple(row)[1:] for row in table.remove_unused(reads).orderBy("version_time").collect()] == [
        (1, 0, True), (2, 2, False), (1, 0, True), (1, 0, False)]
    assert rows_of(table, version=2) == [(2,), (2,)] and rows_of(table) == [(4,)]
    again = table.remove_unused(reads).collect()
    assert len(again) == 2 and not any(row.removed for row in again)
    # What another run wrote stays, even if nothing reads it.
    assert not any(row.removed for row in VersionedTable(spark, path, "n int").remove_unused(reads.limit(0)).collect())
