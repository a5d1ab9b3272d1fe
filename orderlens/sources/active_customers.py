"""Stored daily summaries of active customers, for distinct counts over any dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.merged_loads import MergedLoads

# 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14

SUMMARY_SCHEMA = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("customers", T.BinaryType())])


class ActiveCustomers(MergedLoads):
    """One distinct-count sketch of customers per order day, kept load by load.

    A load adds sketches for the order days that it holds and reads no earlier orders.
    Sketches of one day are united when read; a customer counted twice, or a load merged
    again, changes nothing.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir, SUMMARY_SCHEMA)

    def merge(self, rows: DataFrame, last_load: dt.date | None = None, n_loads: int = 1) -> None:
        """Summarise the order days of whole loads and commit."""
        active = rows.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
        sketches = active.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
        self.append(sketches, last_load, n_loads)

    def merge_pending(self, rows: DataFrame, loads_per_merge: int = 31) -> int:
        """Merge every load not yet committed; see ``merge_pending_with``."""
        return self.merge_pending_with(self.merge, rows, loads_per_merge)

    def summaries(self) -> DataFrame:
        """One row per order day: order_date, customers (its sketch)."""
        return self.committed_rows().groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))

    def in_ranges(self, lengths: Sequence[int] = (7, 30, 90)) -> DataFrame:
        """Estimated distinct customers of the ``lengths`` days that end with each calendar
        day from the first to the last order day.

        The calendar is cut into stretches as long as the longest range. Each is handled
        together with the one before it, which holds all the days it looks back on.

        Columns: range_end, n_days, n_customers.
        """
        days = self.summaries()
        span = days.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
        calendar = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
        number = F.unix_date("order_date")
        stretch = F.floor(number / max(lengths))
        placed = calendar.join(days, "order_date", "left").select(
            "order_date", "customers", number.alias("day"), stretch.alias("own"), F.explode(F.array(stretch, stretch + 1)).alias("stretch")
        )

        def estimate(n: int):
            back = Window.partitionBy("stretch").orderBy("day").rangeBetween(1 - n, 0)
            customers = F.hll_sketch_estimate(F.hll_union_agg("customers").over(back))
            return F.struct(F.lit(n).alias("n_days"), F.coalesce(customers, F.lit(0)).cast("double").alias("n_customers"))

        estimates = placed.select("order_date", "own", "stretch", F.array(*(estimate(n) for n in lengths)).alias("ranges"))
        return estimates.where("own = stretch").select(F.col("order_date").alias("range_end"), F.inline("ranges"))
