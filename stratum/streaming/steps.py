"""Step outputs that survive replays without deleting anything.

A streaming job's micro-batch may run more than once (a restart replays the batch
whose progress was not committed). Each run of a step writes its outputs into
fresh folders ``<part>/seq=<step>/attempt=<id>`` and, last, a one-row commit record
``commits/seq=<step>/attempt=<id>``. Readers use, for every step, the committed
attempt with the smallest id, and ignore the rest: an attempt that stopped half way
never becomes visible, and nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StepStore:
    """Committed step outputs of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_attempt() -> str:
        # The letter keeps partition discovery from reading an all-digit id as a number.
        return "a" + uuid.uuid4().hex

    def write(self, part: str, df: DataFrame, seq: int, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{part}/seq={seq}/attempt={attempt}")

    def commit(self, seq: int, attempt: str) -> None:
        """Make the attempt's outputs visible (written after all of them)."""
        record = self.spark.range(1).select(F.lit(seq).alias("step"), F.lit(attempt).alias("attempt_id"))
        self.write("commits", record, seq, attempt)

    def chosen(self) -> DataFrame | None:
        """One committed attempt per step: (seq, attempt)."""
        commits = self._read("commits")
        if commits is None:
            return None
        return commits.groupBy("seq").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, seq: int) -> bool:
        chosen = self.chosen()
        return chosen is not None and chosen.where(F.col("seq") == F.lit(seq)).limit(1).count() > 0

    def read(self, part: str, current: tuple[int, str] | None = None) -> DataFrame | None:
        """Rows of ``part`` from committed attempts (plus the running ``current`` attempt)."""
        rows = self._read(part)
        if rows is None:
            return None
        visible = self.chosen()
        if current is not None:
            mine = self.spark.createDataFrame([current], "seq int, attempt string")
            visible = mine if visible is None else visible.unionByName(mine)
        if visible is None:
            return None
        return rows.join(visible, ["seq", "attempt"], "left_semi").drop("attempt")

    def _read(self, part: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{part}")
        except AnalysisException:
            return None
