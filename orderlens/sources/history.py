"""A stored history of record versions, kept current load by load.

A version is an unbroken run of records with equal content. Each merge reads the
open version of the keys that it brings records for, continues or closes it and
appends new versions. The table is append-only: a version that changed is written
again, and the row that has seen more of it counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.merged_loads import MergedLoads, possibly_among


class VersionHistory(MergedLoads):
    """Versions of the records of each ``key``, told apart by the ``content`` columns.

    Records follow each other by ``loaded_at``, then ``ingest_seq``. Each version
    keeps the place of its last record, so a record that was merged before is
    known by its place and changes nothing.
    """

    def __init__(self, spark: SparkSession, state_dir: str, records: T.StructType, key: str, content: Sequence[str]):
        self.key, self.content = key, list(content)
        stored = T.StructType(
            [records[key], T.StructField("version", T.IntegerType())]
            + [records[c] for c in self.content]
            + [
                T.StructField("valid_from", T.TimestampType()),
                T.StructField("valid_to", T.TimestampType()),
                T.StructField("n_records", T.LongType()),
                T.StructField("last_loaded_at", T.TimestampType()),
                T.StructField("last_seq", T.LongType()),
            ]
        )
        super().__init__(spark, state_dir, stored)

    def _latest(self, rows: DataFrame, *by: str) -> DataFrame:
        """The row of each group in ``by`` that has seen the most."""
        seen = F.struct("version", "n_records", F.col("valid_to").isNotNull().alias("closed"))
        return rows.groupBy(*by).agg(F.max_by(F.struct(*self.schema.fieldNames()), seen).alias("row")).select("row.*")

    def history(self) -> DataFrame:
        """One row per version: key, ``version`` from 1, content, ``valid_from``,
        ``valid_to`` (null for the last) and ``n_records``."""
        return self._latest(self.committed_rows(), self.key, "version").drop("last_loaded_at", "last_seq")

    def merge(self, rows: DataFrame, last_load: dt.date | None = None, n_loads: int = 1) -> None:
        """Merge whole loads into the history and commit."""
        content = F.struct(*self.content).alias("content")
        open_versions = self._latest(possibly_among(self.committed_rows(), rows, [self.key]), self.key)
        known = open_versions.select(
            self.key, content, "version", "valid_from", "n_records", F.struct("last_loaded_at", "last_seq").alias("place")
        )
        new = rows.select(
            self.key,
            content,
            F.lit(0).alias("version"),
            F.col("loaded_at").alias("valid_from"),
            F.lit(1).cast("long").alias("n_records"),
            F.struct(F.col("loaded_at").alias("last_loaded_at"), F.col("ingest_seq").alias("last_seq")).alias("place"),
        )
        whole = Window.partitionBy(self.key)
        in_order = whole.orderBy("place", F.col("version").desc())
        merged_to = F.max(F.when(F.col("version") > 0, F.col("place"))).over(whole)
        records = (
            known.unionByName(new)
            .withColumn("merged_to", merged_to)
            .where("version > 0 OR merged_to IS NULL OR place > merged_to")
            .withColumn("n_new", F.count_if(F.col("version") == 0).over(whole))
            .where("n_new > 0")
            .withColumn("begins", (F.row_number().over(in_order) == 1) | ~F.lag("content").over(in_order).eqNullSafe(F.col("content")))
            .withColumn("number", F.sum(F.col("begins").cast("int")).over(in_order) - 1 + F.greatest(F.max("version").over(whole), F.lit(1)))
        )
        versions = records.groupBy(self.key, F.col("number").cast("int").alias("version")).agg(
            F.any_value("content").alias("content"),
            F.min("valid_from").alias("valid_from"),
            F.sum("n_records").alias("n_records"),
            F.max("place").alias("place"),
        )
        following = F.lead("valid_from").over(Window.partitionBy(self.key).orderBy("version"))
        self.append(versions.select(self.key, "version", "content.*", "valid_from", following.alias("valid_to"), "n_records", "place.*"), last_load, n_loads)

    def merge_pending(self, rows: DataFrame, loads_per_merge: int = 31) -> int:
        """Merge every load not yet committed; see ``merge_pending_with``."""
        return self.merge_pending_with(self.merge, rows, loads_per_merge)
