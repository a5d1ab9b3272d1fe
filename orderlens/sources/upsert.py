"""Incremental first-wins merges of successive loads into a current table.

A target table holds one row per key. Loads are merged in load order: a row
whose key is absent from the target is inserted, a row whose key is present
changes nothing, and within one merge the row that was loaded first wins. Because
inserts never overwrite, merging several consecutive loads in one step gives the
same target as merging them one at a time, so pending loads are merged in groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.merged_loads import MergedLoads, possibly_among

#: Rows of one load follow each other by ``ingest_seq``.
LOAD_ORDER = ("loaded_at", "ingest_seq")


class FirstWinsMerge(MergedLoads):
    """A target table keyed by ``keys`` where the first row of a key in ``order_by``
    wins. Keys compare null-safely: null equals null."""

    def __init__(
        self, spark: SparkSession, state_dir: str, schema: T.StructType, keys: Sequence[str], order_by: Sequence[str] = LOAD_ORDER
    ):
        super().__init__(spark, state_dir, schema)
        self.keys = list(keys)
        self.order_by = list(order_by)

    def target(self) -> DataFrame:
        """The current table."""
        return self.committed_rows()

    def merge(self, rows: DataFrame, last_load: dt.date | None = None, n_loads: int = 1) -> None:
        """Merge ``rows`` (one or more whole loads) into the target and commit."""
        present = possibly_among(self.target(), rows, self.keys).withColumn("_new", F.lit(False))
        w = Window.partitionBy(*self.keys).orderBy("_new", *self.order_by)
        both = present.unionByName(rows.select(*present.columns[:-1], F.lit(True).alias("_new")))
        firsts = both.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").where("_new")
        self.append(firsts, last_load, n_loads)

    def merge_pending(self, rows: DataFrame, loads_per_merge: int = 31) -> int:
        """Merge every load not yet committed; see ``merge_pending_with``."""
        return self.merge_pending_with(self.merge, rows, loads_per_merge)
