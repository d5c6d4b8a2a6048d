"""A folder of versioned Parquet tables with safe full refresh and append.

A failed ``mode('overwrite')`` leaves a Parquet folder empty, so a table is
never rewritten in place.  Each load writes a new part folder; only after the
write has committed is a one-row entry appended to the store's manifest, and
readers resolve a table from the manifest.  A failed load therefore leaves
the previous rows readable, and two loads never interleave their files.

A keyed table is divided by a hash of its key, and each division has its own
parts, so that a merge rewrites only the divisions that hold a key it touches.

The root must be a folder every executor can reach (the shared folder that
``spark.checkpoint.dir`` names on a cluster).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("built_from", T.MapType(T.StringType(), T.StringType())),
])


@dataclass(frozen=True)
class Part:
    """Rows written to the store, which readers see once the part is committed.

    ``built_from`` may record which version of each input the rows were made from.
    """

    table: str
    name: str
    rows: int
    built_from: dict[str, str] = field(default_factory=dict)


def configured_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which the session must name."""
    folder = configured_folder(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the session")
    return folder.rstrip("/")


def load_start() -> _dt.datetime:
    """Wall-clock start of a load, in UTC without zone."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def ntz_literal(ts: _dt.datetime):
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


class Warehouse:
    """Named tables under ``root``; see the module docstring for the protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, name: str = "fundflow-warehouse") -> "Warehouse":
        return cls(spark, f"{shared_folder(spark)}/{name}")

    # -- manifest -------------------------------------------------------------
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def commit(self, parts: Iterable[Part], action: str = "replace") -> None:
        """Make written parts visible, all at once: they are one file of the manifest."""
        now = _dt.datetime.now(_dt.timezone.utc)
        entries = [(p.table, p.name, action, p.rows, now, p.built_from) for p in parts]
        rows = self.spark.createDataFrame(entries, _MANIFEST_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self._manifest_path())

    def current(self) -> dict[str, list[Part]]:
        """Per table its parts: that of its last full refresh and those appended since.

        Earlier history is left out before anything reaches the driver.
        """
        try:
            manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path())
        except AnalysisException:
            return {}  # no manifest yet: the store is empty
        later = (Window.partitionBy("table_name").orderBy(F.desc("committed_at"), F.desc("part"))
                 .rowsBetween(Window.unboundedPreceding, -1))
        replaced = F.coalesce(F.max(F.col("action") == "replace").over(later), F.lit(False))
        found: dict[str, list[Part]] = {}
        for row in sorted(manifest.withColumn("replaced", replaced).where(~F.col("replaced")).collect(),
                          key=lambda row: (row["committed_at"], row["part"])):
            part = Part(row["table_name"], row["part"], row["rows"], row["built_from"] or {})
            found.setdefault(part.table, []).append(part)
        return found

    def parts(self, name: str) -> list[Part]:
        """The current parts of a table, those of all its divisions if it is keyed."""
        return [part for table, parts in self.current().items() if table.split("#")[0] == name for part in parts]

    def version(self, name: str) -> str:
        """Changes whenever the table's rows are replaced or added to."""
        return ",".join(part.name for part in self.parts(name))

    # -- tables ---------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def path(self, part: Part) -> str:
        return f"{self.root}/{part.table.split('#')[0]}/{part.name}"

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        return self.spark.read.parquet(*[self.path(part) for part in parts])

    def read(self, name: str) -> DataFrame:
        parts = self.parts(name)
        if not parts:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self.read_parts(parts)

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create ``name`` as an empty table with ``schema`` when it is missing."""
        if not self.exists(name):
            self._write(name, self.spark.createDataFrame([], schema), "replace")

    def replace(self, name: str, df: DataFrame) -> int:
        """Full refresh: the new rows become visible only after they are written."""
        return self._write(name, df, "replace")

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Full refresh of several tables: readers see the new rows of all of them or of none."""
        parts = [self.write(name, df) for name, df in tables.items()]
        self.commit(parts)
        return {part.table: part.rows for part in parts}

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to the table; returns how many it then has."""
        return self._write(name, df, "append")

    def append_once(self, name: str, df: DataFrame, load: str) -> bool:
        """Add the rows of a named load unless the table has them already; returns whether it added them.

        A load that is repeated after a failure thus leaves one copy of its
        rows.  A full refresh of the table forgets its loads.
        """
        if any(part.built_from.get("load") == load for part in self.parts(name)):
            return False
        self.commit([self.write(name, df, {"load": load})], "append")
        return True

    def merge(self, name: str, rows: DataFrame, keys: list[str], best: Callable[[DataFrame], DataFrame],
              divisions: int = 64) -> int:
        """Merge rows into a keyed table; returns how many of its divisions were rewritten.

        ``best`` reduces stored and new rows to those that stay, one per key
        (NULLs equal).  Only divisions with a key among ``rows`` are read and
        written; they change together.  The number of divisions is fixed by
        the first merge: choose it so that one division is a few hundred MB.
        """
        stored = {part.table: part for part in self.parts(name) if "#" in part.table}
        divisions = int(next(iter(stored.values())).built_from["divisions"]) if stored else divisions
        division = F.pmod(F.xxhash64(*keys), F.lit(divisions)).cast("int").alias("_division")
        touched = [f"{name}#{row[0]}" for row in rows.select(division).distinct().collect()]
        if not touched:
            return 0
        old = [stored[table] for table in touched if table in stored]
        merged = best(self.read_parts(old).unionByName(rows) if old else rows).select("*", division)
        part = self.write(name, merged.repartition("_division"), by="_division")
        sizes = self.spark.read.parquet(self.path(part)).groupBy("_division").count().collect()
        self.commit([Part(f"{name}#{row['_division']}", f"{part.name}/_division={row['_division']}", row["count"],
                          {"divisions": str(divisions)}) for row in sizes])
        return len(sizes)

    def publish(self, name: str, view: str | None = None) -> DataFrame:
        """Expose the current version of ``name`` under a stable view name."""
        df = self.read(name)
        df.createOrReplaceTempView(view or name)
        return df

    def write(self, name: str, df: DataFrame, built_from: dict[str, str] | None = None, by: str | None = None) -> Part:
        """Write rows to a new part that nobody reads until it is committed; ``by`` gives each value its own folder."""
        part = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{part}"
        df.write.mode("errorifexists").parquet(path, partitionBy=by)
        return Part(name, part, self.spark.read.parquet(path).count(), built_from or {})

    def _write(self, name: str, df: DataFrame, action: str) -> int:
        part = self.write(name, df)
        self.commit([part], action)
        return part.rows if action == "replace" else self.read(name).count()
