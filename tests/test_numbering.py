"""Places within groups that span several ranges, against Python's enumerate."""

from tickwise.operators.numbering import in_ranges, place_in_group
from tickwise.session import new_work_dir


def test_places_go_on_across_ranges(spark):
    rows = [("big", i * 7919 % 1000) for i in range(1000)] + [(f"small{i % 40}", i) for i in range(200)]
    table = spark.createDataFrame(rows, "name string, at int").repartition(5)
    ranged = in_ranges(table, ["name", "at"], new_work_dir(spark, "numbering"), ranges=13)
    assert ranged.filter("name = 'big'").select("part").distinct().count() > 5
    found = {(row.name, row.at): row.place for row in place_in_group(ranged, ["name"], ["at"]).collect()}
    for name in {name for name, _ in rows}:
        for place, at in enumerate(sorted(at for other, at in rows if other == name), 1):
            assert found[name, at] == place


def test_numbering_all_rows_and_no_rows(spark):
    table = spark.range(500)
    ranged = in_ranges(table, ["id"], new_work_dir(spark, "numbering"), ranges=7)
    assert all(row.place == row.id + 1 for row in place_in_group(ranged, [], ["id"]).collect())
    ranged = in_ranges(table.limit(0), ["id"], new_work_dir(spark, "numbering"))
    assert place_in_group(ranged, [], ["id"]).count() == 0
