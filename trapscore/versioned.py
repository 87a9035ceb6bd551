"""Tables that a repeated job updates in atomic versions.

Rows are stored by UTC day. An update writes the days that it changes to a new folder, then
a small version file that names the folder of every day. Readers follow the newest version
file, so they see all of an update or nothing. A job that is killed before the version file
is there leaves the table as it was, and one that runs again after it finds its update
applied. One job may write at a time.

    data/<version>-<id>/day=2026-03-01/...   rows of the days that this version changed
    versions/<version>.json                  folder of each day, last batch of each writer, notes
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trapscore.functions.columns import utc_day


@dataclass
class Version:
    """What one version file says."""

    number: int = -1
    days: dict[str, str] = field(default_factory=dict)
    writers: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def changed_days(self) -> set[str]:
        """The days that this version wrote anew."""
        return {day for day, folder in self.days.items() if folder.startswith(f"{self.number:012d}-")}


class VersionedTable:
    """A table under ``path`` whose rows are divided by the UTC day of ``time_column``.

    Folders that a running job has replaced are deleted once ``keep`` newer versions
    exist; only those that this object wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, time_column: str = "window_start",
                 keep: int = 10):
        self.spark, self.path, self.time_column, self.keep = spark, path.rstrip("/"), time_column, keep
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._written: set[str] = set()
        self._recent: deque[Version] = deque(maxlen=keep)

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _storage(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        fs, path = self._storage(), self._path(folder)
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def latest(self) -> Version:
        """The newest version; an empty one if nothing was written yet."""
        numbers = [int(n[:-5]) for n in self._names("versions") if n.endswith(".json") and n[:-5].isdigit()]
        if not numbers:
            return Version()
        stream = self._storage().open(self._path(f"versions/{max(numbers):012d}.json"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(max(numbers), **json.loads(text))

    def rows(self, version: Version | None = None, days: set[str] | None = None) -> DataFrame:
        """The rows of a version, the newest by default, or only those of the given days."""
        stored = (version or self.latest()).days
        paths = [f"{self.path}/data/{folder}/day={day}" for day, folder in sorted(stored.items()) if days is None or day in days]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, base: Version, rows: DataFrame, days: set[str], writer: str = "", batch_id: int = 0,
                dropped: set[str] = frozenset(), notes: dict | None = None) -> Version:
        """Store ``rows`` as the whole content of ``days``, on top of version ``base``; ``dropped`` days go."""
        number = base.number + 1
        folder = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        written: dict[str, str] = {}
        if days:
            # Few files for a small day; a large one is split by its measured size.
            (rows.select(*self.schema.names, utc_day(self.time_column).alias("day")).hint("rebalance", F.col("day"))
                 .write.partitionBy("day").parquet(f"{self.path}/data/{folder}"))
            self._written.add(folder)
            written = {n[4:]: folder for n in self._names(f"data/{folder}") if n.startswith("day=")}
        kept = {day: old for day, old in base.days.items() if day not in days and day not in dropped}
        new = Version(number, kept | written, base.writers | {writer: batch_id}, base.notes if notes is None else notes)
        self._publish(new)
        self._tidy(new)
        return new

    def upsert(self, updates: DataFrame, keys: list[str], writer: str, batch_id: int) -> None:
        """Put ``updates`` in place of the rows with the same keys. A batch that was applied before changes nothing."""
        base = self.latest()
        if base.writers.get(writer, -1) >= batch_id:
            return
        days = {str(r[0]) for r in updates.select(utc_day(self.time_column)).distinct().collect()}
        kept = self.rows(base, days).join(updates.select(*keys), keys, "left_anti")
        self.replace(base, kept.unionByName(updates.select(*self.schema.names)), days, writer, batch_id)

    def _publish(self, version: Version) -> None:
        fs, target = self._storage(), self._path(f"versions/{version.number:012d}.json")
        draft = self._path(f"versions/.{version.number:012d}-{uuid.uuid4().hex[:8]}")
        out = fs.create(draft, True)
        try:
            out.write(bytearray(json.dumps({"days": version.days, "writers": version.writers, "notes": version.notes}).encode()))
        finally:
            out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job has written version {version.number} of {self.path}")

    def _tidy(self, version: Version) -> None:
        """Delete folders of this run that none of the recent versions names."""
        self._recent.append(version)
        if len(self._recent) == self.keep:
            used = {folder for v in self._recent for folder in v.days.values()}
            for folder in self._written - used:
                self._storage().delete(self._path(f"data/{folder}"), True)
            self._written &= used
