"""Warehouse storage: layers as catalog namespaces, tables replaced all at once.

Each layer (bronze, silver, star, gold, audit) is a catalog database whose files
live under the warehouse root, a folder every executor can reach. A table is
replaced by writing the new rows to a fresh version folder and then pointing the
catalog entry at it in one metadata step. Until that step, readers see the complete
previous version; a failed or interrupted write leaves the previous version in
place, and a rerun simply writes another version. Version folders of earlier runs
are left for the retention policy of the storage to remove.

Append-only tables (load log, quality reports, stream outputs) keep one folder and
receive new files with ``INSERT INTO``.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.sources.schemas import LOAD_LOG, ddl

LAYERS = ("bronze", "silver", "star", "gold", "audit")
# Layers that a reset empties, views before the tables they read.
RESET_LAYERS = ("gold", "star", "silver", "bronze")


def new_run_id(now: _dt.datetime | None = None) -> str:
    stamp = (now or _dt.datetime.now()).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class LogEntry:
    run_id: str
    layer: str
    table_name: str
    rows: int | None
    status: str
    error: str | None
    started_at: _dt.datetime
    seconds: float


class Warehouse:
    """The layered table store under ``root``, registered in the session catalog.

    ``prefix`` is prepended to every layer's database name, so that several
    warehouses can live in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.logging = threading.Lock()
        self.versions: list[tuple[str, str]] = []  # layer and folder of each version written here

    # Layers and names ---------------------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def create_layers(self) -> None:
        """Create every layer that does not exist yet (existing ones are kept)."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'"
            )

    def objects(self, layer: str) -> list:
        """The tables and views of a layer, none if it does not exist."""
        database = self.database(layer)
        if not self.spark.catalog.databaseExists(database):
            return []
        return [t for t in self.spark.catalog.listTables(database) if not t.isTemporary]

    def reset(self) -> list[tuple[str, int]]:
        """Drop everything in the bronze, silver and gold layers; (layer, objects left) for each.

        The stored star goes too, since it holds the rows of the gold views. The load log and
        quality reports stay. Missing layers are created. Stored rows are deleted where this
        object wrote them; those of earlier runs belong to nothing any more and are left to the
        retention policy of the storage, like old table versions.
        """
        for layer in RESET_LAYERS:
            for found in self.objects(layer):
                kind = "VIEW" if found.tableType == "VIEW" else "TABLE"
                self.spark.sql(f"DROP {kind} IF EXISTS {self.database(layer)}.`{found.name}`")
        self._delete_versions([v for v in self.versions if v[0] in RESET_LAYERS])
        self.create_layers()
        return [(layer, len(self.objects(layer))) for layer in ("bronze", "silver", "gold")]

    def _delete_versions(self, written: list[tuple[str, str]]) -> None:
        """Delete the files of table versions that this object wrote."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for _, version in written:
            path = jvm.org.apache.hadoop.fs.Path(version)
            path.getFileSystem(conf).delete(path, True)
        self.versions = [v for v in self.versions if v not in written]

    def delete_replaced(self, layer: str, table: str) -> None:
        """Delete the versions of a table that this object wrote and has replaced since.

        Frames that still read such a version fail from then on. Versions of earlier runs are
        left to the retention policy of the storage.
        """
        mine = [v for v in self.versions if v[1].startswith(f"{self.root}/{layer}/{table}/")]
        self._delete_versions(mine[:-1])

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def is_view(self, layer: str, table: str) -> bool:
        if not self.exists(layer, table):
            return False
        return self.spark.catalog.getTable(self.name(layer, table)).tableType == "VIEW"

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def location(self, layer: str, table: str) -> str | None:
        if not self.exists(layer, table) or self.is_view(layer, table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    # Writing ------------------------------------------------------------------------

    def replace(self, layer: str, table: str, df: DataFrame, schema: T.StructType | None = None) -> int:
        """Replace ``layer.table`` with ``df`` all at once; returns the rows written.

        The rows are counted while they are written (an observation on the write),
        not by a second pass.
        """
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        schema = df.schema
        version = f"{self.root}/{layer}/{table}/v={new_run_id()}"
        self.versions.append((layer, version))
        seen = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(version)
        rows = int(seen.get["rows"])
        full = self.name(layer, table)
        if self.exists(layer, table) and self.read(layer, table).schema.simpleString() != schema.simpleString():
            # A changed column list cannot be switched in place; the new table replaces the old.
            self.spark.sql(f"DROP TABLE {full}")
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
            self.spark.sql(f"REFRESH TABLE {full}")
        else:
            self.spark.sql(f"CREATE TABLE {full} ({ddl(schema)}) USING parquet LOCATION '{version}'")
        return rows

    def replace_parts(self, layer: str, table: str, df: DataFrame, part: str, in_place: DataFrame | None = None) -> int:
        """Replace the parts of ``layer.table`` that ``df`` has rows of; returns the rows written.

        ``in_place`` holds further rows of the same columns, as they are read from the stored
        table. They lie together by part already, so they are written without a shuffle.

        ``part`` is the int column by which the table is stored. The rows go to a fresh
        version folder, to which the catalog entry of each written part is then switched.
        Other parts keep their files. A stop between two switches leaves every part either
        old or new; running the same write again completes it.
        """
        full = self.name(layer, table)
        version = f"{self.root}/{layer}/{table}/v={new_run_id()}"
        self.versions.append((layer, version))
        seen = Observation(f"rows_{uuid.uuid4().hex}")
        # Counted above the exchange: without rows, adaptive execution drops what lies below it.
        dealt = df.select(*[c for c in df.columns if c != part], part).hint("rebalance", part)
        if in_place is not None:
            dealt = dealt.unionByName(in_place)
        counted = dealt.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").option("compression", "zstd").partitionBy(part).parquet(version)
        if not self.exists(layer, table):
            self.spark.sql(
                f"CREATE TABLE {full} ({ddl(counted.schema)}) USING parquet PARTITIONED BY ({part})"
                f" LOCATION '{self.root}/{layer}/{table}'"
            )
        rows = int(seen.get["rows"])
        if rows:
            written = self.spark.read.parquet(version).select(part).distinct().collect()
            known = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {full}").collect()}
            for value in sorted(r[part] for r in written):
                one, place = f"PARTITION ({part}={value})", f"LOCATION '{version}/{part}={value}'"
                change = f"{one} SET {place}" if f"{part}={value}" in known else f"ADD {one} {place}"
                self.spark.sql(f"ALTER TABLE {full} {change}")
            self.spark.sql(f"REFRESH TABLE {full}")
        return rows

    def append(self, layer: str, table: str, df: DataFrame, schema: T.StructType) -> None:
        """Append rows to an append-only table, creating it on first use."""
        full = self.name(layer, table)
        if not self.exists(layer, table):
            self.spark.sql(
                f"CREATE TABLE {full} ({ddl(schema)}) USING parquet LOCATION '{self.root}/{layer}/{table}'"
            )
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(full)

    # Load log -----------------------------------------------------------------------

    def log(self, entries: list[LogEntry]) -> None:
        """Append load-log rows (one per table load)."""
        if not entries:
            return
        rows = [
            (e.run_id, e.layer, e.table_name, e.rows, e.status, e.error, e.started_at, float(e.seconds))
            for e in entries
        ]
        with self.logging:  # loads that run side by side end one by one
            self.append("audit", "load_log", self.spark.createDataFrame(rows, LOAD_LOG), LOAD_LOG)

    def load_log(self) -> DataFrame:
        return self.read("audit", "load_log")


class TimedLoad:
    """Times one table load and produces its load-log entry."""

    def __init__(self, run_id: str, layer: str, table: str):
        self.run_id, self.layer, self.table = run_id, layer, table
        self.started_at = _dt.datetime.now()
        self._t0 = time.monotonic()

    def ok(self, rows: int) -> LogEntry:
        return LogEntry(self.run_id, self.layer, self.table, rows, "OK", None, self.started_at,
                        time.monotonic() - self._t0)

    def failed(self, error: BaseException) -> LogEntry:
        text = f"{type(error).__name__}: {error}"
        return LogEntry(self.run_id, self.layer, self.table, None, "FAILED", text, self.started_at,
                        time.monotonic() - self._t0)
