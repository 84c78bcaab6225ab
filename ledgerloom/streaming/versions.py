"""Tables written once per micro-batch: ``<root>/batch=<n>``.

``foreachBatch`` may run a batch again after a failure. Batch ``n`` always reads
the newest version below ``n`` and (re)writes version ``n``, so a replay writes
the same rows again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.sources import fs

PREFIX = "batch="


class BatchVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch: int) -> str:
        return f"{self.root}/{PREFIX}{batch:012d}"

    def _is_complete(self, batch: int) -> bool:
        return fs.exists(self.spark, f"{self.path(batch)}/_SUCCESS")

    def committed(self) -> list[int]:
        found = [int(name[len(PREFIX):]) for name in fs.list_names(self.spark, self.root)
                 if name.startswith(PREFIX)]
        return sorted(b for b in found if self._is_complete(b))

    def latest_before(self, batch: int) -> int | None:
        """Newest complete version below ``batch`` (checks from the newest down)."""
        found = sorted((int(name[len(PREFIX):]) for name in fs.list_names(self.spark, self.root)
                        if name.startswith(PREFIX)), reverse=True)
        for b in found:
            if b < batch and self._is_complete(b):
                return b
        return None

    def read(self, batch: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(batch))

    def write(self, batch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(batch))

    def latest(self, schema: T.StructType) -> DataFrame | None:
        done = self.committed()
        return self.read(done[-1], schema) if done else None
