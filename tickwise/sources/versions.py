"""Tables that change by adding files and then one small record that readers follow.

A change writes its rows to a new folder. Only then is a commit record added, which
names the folder of every part of the table. A crash before the record leaves the
table as it was; files of the failed attempt are never read. Readers hold on to the
version they opened, since its files stay until retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.files import exists, names_in, remove_own

_RECORD = "part string, folder string, written_at timestamp"


class VersionedTable:
    """A Parquet table in parts (for example days), each replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        #: Folders of versions written through this object; retention removes no others.
        self._own: dict[int, set[str]] = {}

    def _numbers(self) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in names_in(self.spark, f"{self.path}/commits") if name.startswith("number="))

    def _committed(self, number: int) -> bool:
        return any(name.startswith("part-") for name in names_in(self.spark, f"{self.path}/commits/number={number}"))

    def latest(self) -> int | None:
        """Number of the newest version, or None if there is none yet."""
        return next((number for number in reversed(self._numbers()) if self._committed(number)), None)

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Where each part of a version lies (the newest one by default)."""
        version = self.latest() if version is None else version
        if version is None:
            return {}
        record = self.spark.read.schema(_RECORD).parquet(f"{self.path}/commits/number={version}")
        return {row.part: row.folder for row in record.collect()}

    def read(self, version: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """The rows of a version, or only of some of its parts."""
        there = self.parts(version)
        folders = [folder for part, folder in there.items() if parts is None or part in parts]
        if not folders:
            # With a limit of 0 Spark knows that there are no rows, and plans no joins with them.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace_parts(self, rows: DataFrame, part: str) -> None:
        """Replace the parts that ``rows`` name in column ``part`` and keep all others."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.select(*self.schema.names, F.col(part).cast("string").alias("part")).write.partitionBy("part").parquet(folder)
        new = {name.partition("=")[2]: f"{folder}/{name}" for name in names_in(self.spark, folder) if name.startswith("part=")}
        if new:
            self._commit([((self._numbers() or [0])[-1] + 1, dt.datetime.now(dt.timezone.utc), self.parts() | new)])

    def replace_all_at(self, rows: DataFrame, time: str) -> None:
        """Replace the whole table once for each time in column ``time``, by the rows that carry it; null times are left out."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.filter(F.col(time).isNotNull()).select(*self.schema.names, F.unix_micros(time).alias("at")).repartition("at") \
            .write.partitionBy("at").parquet(folder)
        times = sorted(int(name.partition("=")[2]) for name in names_in(self.spark, folder) if name.startswith("at="))
        first = (self._numbers() or [0])[-1] + 1
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        if times:
            self._commit([(first + i, epoch + dt.timedelta(microseconds=at), {"all": f"{folder}/at={at}"}) for i, at in enumerate(times)])

    def _commit(self, versions: list[tuple[int, dt.datetime, dict[str, str]]]) -> None:
        rows = [(number, part, folder, written_at) for number, written_at, parts in versions for part, folder in parts.items()]
        (self.spark.createDataFrame(rows, f"number bigint, {_RECORD}").coalesce(1)
         .write.mode("append").partitionBy("number").parquet(f"{self.path}/commits"))
        self._own |= {number: set(parts.values()) for number, _, parts in versions}

    def history(self) -> list[tuple[int, dt.datetime]]:
        """Number and time of every version whose files are still there, oldest first."""
        if not self._numbers():
            return []
        rows = self.spark.read.schema(f"{_RECORD}, number bigint").parquet(f"{self.path}/commits").select(
            "number", F.unix_micros("written_at").alias("at"), "folder").collect()
        gone = {row.number for row in rows if not exists(self.spark, row.folder)}
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return sorted({(row.number, epoch + dt.timedelta(microseconds=row["at"])) for row in rows if row.number not in gone})

    def remove_unused(self, reads: DataFrame) -> DataFrame:
        """Remove old versions that no open read uses; the newest always stays.

        ``reads`` holds ``opened_at`` and ``closed_at``, null while a read is open. A
        read uses the newest version written when it was opened. One row per
        version that was there: ``version_time, rows, open_reads, removed``. Only
        versions written through this object are removed, and files that a kept
        version shares stay.
        """
        there = self.history()
        report = "version_time timestamp, rows bigint, open_reads bigint, removed boolean"
        if not there:
            return self.spark.createDataFrame([], report)
        # The list of versions is as short as the folder listing it comes from.
        times = F.array(*(F.lit(at) for _, at in there))
        used = F.size(F.filter(times, lambda at: at <= F.col("opened_at")))
        counts = {row.used: row["count"] for row in reads.filter("closed_at is null").select(used.alias("used")).groupBy("used").count().collect()}
        out, kept, dropped = [], set(), set()
        for place, (number, at) in enumerate(there, 1):
            unused = place < len(there) and not counts.get(place) and number in self._own
            (dropped if unused else kept).update(self.parts(number).values())
            out.append((at, self.read(number).count(), counts.get(place, 0), unused))
        for folder in sorted(dropped - kept):
            if any(folder in own for own in self._own.values()):
                remove_own(self.spark, folder)
        return self.spark.createDataFrame(out, report)
