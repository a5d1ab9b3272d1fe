"""Tables that grow load by load, with a commit for each step.

Storage is append-only Parquet under a state folder. Every step tags its rows with a
batch id and makes them visible by writing one commit row. A step stopped before its
commit leaves invisible rows behind, and the same loads are merged again on resume.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import utc_date

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("last_load", T.DateType()),
        T.StructField("n_loads", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


#: Words of 64 bits in the sketch of a load's keys. Their number is fixed, so that the
#: sketch can be broadcast whatever the load's size.
SKETCH_WORDS = 1 << 20


def possibly_among(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All of ``rows`` whose ``keys`` occur in ``others``, null equal to null, and a few more.

    One bit stands for every key of ``others``. Most other rows are left out where they
    are read, before any shuffle.
    """
    key = F.xxhash64(*keys)
    word, bit = F.pmod(key, F.lit(SKETCH_WORDS)).alias("_word"), F.shiftrightunsigned(key, 58).cast("int").alias("_bit")
    sketch = others.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = rows.select("*", word, bit).join(F.broadcast(sketch), "_word")
    return marked.where(F.getbit("_bits", F.col("_bit")) == 1).select(*rows.columns)


def load_day(loaded_at: str | Column = "loaded_at") -> Column:
    """The load a row belongs to: the UTC day of its load timestamp (one
    nightly extract per day)."""
    return utc_date(loaded_at)


def _day_start(day: dt.date) -> Column:
    """The first instant of a UTC day; comparing it with a stored column reaches the scan."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


class MergedLoads:
    """One table under ``state_dir`` and the commits that make its rows count."""

    def __init__(self, spark: SparkSession, state_dir: str, schema: T.StructType):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.schema = schema

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._read("commits", COMMITS_SCHEMA)

    def last_load(self) -> dt.date | None:
        """The last committed load day, or None."""
        return self.commits().agg(F.max("last_load")).first()[0]

    def committed_rows(self) -> DataFrame:
        """All rows of committed batches."""
        rows = self._read("target", T.StructType([*self.schema.fields, T.StructField("batch_id", T.StringType())]))
        return rows.join(self.commits().select("batch_id"), "batch_id", "left_semi").select(*self.schema.fieldNames())

    def append(self, rows: DataFrame, last_load: dt.date | None = None, n_loads: int = 1) -> None:
        """Write ``rows`` as one batch, then commit it."""
        batch = uuid.uuid4().hex
        rows.select(*self.schema.fieldNames(), F.lit(batch).alias("batch_id")).write.mode("append").parquet(self._path("target"))
        commit = self.spark.createDataFrame(
            [(batch, last_load, n_loads)], "batch_id string, last_load date, n_loads long"
        ).withColumn("committed_at", F.current_timestamp())
        # Once this row is written, the batch is part of the table.
        commit.coalesce(1).write.mode("append").parquet(self._path("commits"))

    def merge_pending_with(self, merge: Callable[[DataFrame, dt.date, int], None], rows: DataFrame, loads_per_merge: int) -> int:
        """Call ``merge`` with every load from the last committed day on, in load order,
        ``loads_per_merge`` load days per step. Returns the number of steps.

        The last committed day is read again, because a later load of the same day
        may have arrived since; merging must leave what is already there as it is.

        Only the list of pending load days reaches the driver; its length is
        bounded by the calendar, not by the data.
        """
        done = self.last_load()
        if done is not None:
            rows = rows.where(F.col("loaded_at") >= _day_start(done))
        days = [r[0] for r in rows.select(load_day().alias("day")).distinct().orderBy("day").collect()]
        for i in range(0, len(days), loads_per_merge):
            chunk = days[i : i + loads_per_merge]
            until = _day_start(chunk[-1] + dt.timedelta(days=1))
            merge(rows.where((F.col("loaded_at") >= _day_start(chunk[0])) & (F.col("loaded_at") < until)), chunk[-1], len(chunk))
        return len(range(0, len(days), loads_per_merge))
