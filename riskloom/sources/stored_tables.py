"""Keyed tables on Parquet that jobs upsert into and delete from.

A table is split into parts (say, months). A change writes new files for the parts it
touches, then one commit that lists the files of every part. Readers see the last commit
only, so a job that stops halfway leaves no trace but unused files, and repeating it gives
the same table. One job may change a table at a time; readers need not wait.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.versions import latest_per_key


class StoredTable:
    """The table in folder ``path`` with one row per ``keys``.

    ``part`` is a SQL expression over the keys that names a row's part; there should be
    thousands of parts at most. ``order`` decides between rows of one key that arrive together.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], part: str, order: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.part, self.order = list(keys), f"coalesce(cast({part} as string), 'none')", list(order)

    def _last_commit(self) -> tuple[int, dict[str, str]]:
        """Its number, 0 before the first, and the folder of every part."""
        try:
            commits = self.spark.read.parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = commits.agg(F.max("version")).first()[0]
        rows = commits.where(F.col("version") == last).collect()
        return last, {r["part"]: r["folder"] for r in rows if r["part"] is not None}

    def version(self) -> int:
        """How often the table has changed."""
        return self._last_commit()[0]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The current rows, of the given parts only if any are named."""
        folders = self._last_commit()[1]
        wanted = [folder for part, folder in sorted(folders.items()) if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``; each replaces the stored row with its keys."""
        columns = self.spark.createDataFrame([], self.schema).columns
        staged = f"{self.path}/incoming/{uuid.uuid4().hex}"
        rows.select(*columns).withColumn("part", F.expr(self.part)).write.parquet(staged)
        rows = self.spark.read.parquet(staged)
        touched = [r["part"] for r in rows.select("part").distinct().collect()]
        if not touched:
            return
        stored = self.read(touched).withColumn("part", F.expr(self.part))
        both = stored.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
        winners = latest_per_key(both, self.keys, ["_new", *self.order, *[c for c in columns if c not in self.keys and c not in self.order]])
        self._replace(winners.drop("_new"), touched)

    def newer(self, rows: DataFrame) -> DataFrame:
        """The last of ``rows`` per key, where the stored row is missing or comes before it in ``order``."""
        stored, version = self.read(), F.struct(*self.order)
        rest = [c for c in stored.columns if c not in self.keys and c not in self.order]
        last = latest_per_key(rows.select(*stored.columns), self.keys, [*self.order, *rest])
        held = stored.select(*self.keys, version.alias("_held"))
        return last.join(held, self.keys, "left").where(F.col("_held").isNull() | (version > F.col("_held"))).drop("_held")

    def merge(self, rows: DataFrame) -> None:
        """Upsert the ``rows`` that are new or differ from the stored ones; without any, nothing is written."""
        stored = self.read()
        self.upsert(rows.select(*stored.columns).subtract(stored))

    def delete(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true; parts without any stay as they are."""
        touched = [r["part"] for r in self.read().where(condition).select(F.expr(self.part).alias("part")).distinct().collect()]
        if touched:
            kept = self.read(touched).where(~F.coalesce(condition, F.lit(False)))
            self._replace(kept.withColumn("part", F.expr(self.part)), touched)

    def _replace(self, rows: DataFrame, touched: Sequence[str]) -> None:
        """Write all rows of the touched parts, then commit."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = self.spark.read.schema(f"{self.schema}, part string").parquet(folder).select("part").distinct().collect()
        last, folders = self._last_commit()
        folders = {p: f for p, f in folders.items() if p not in touched} | {r["part"]: f"{folder}/part={r['part']}" for r in written}
        commit = self.spark.createDataFrame([(None, None), *folders.items()], "part string, folder string")
        commit.coalesce(1).write.mode("error").parquet(f"{self.path}/commits/version={last + 1}")
