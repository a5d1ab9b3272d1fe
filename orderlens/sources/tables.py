"""Loaders for the three input tables.

The loaders only declare the scan; column pruning and filter pushdown into the
Parquet reader are left to Catalyst, so a job that needs two columns reads two.

- ``order_headers``: one row per order record as loaded. ``order_id`` is not a
  key; ``ingest_seq`` orders the rows in load order.
- ``order_lines``: one row per order line as loaded. ``item_id`` is not a key.
- ``order_files``: raw CSV extract files, one row per physical line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_HEADERS = "order_headers"
ORDER_LINES = "order_lines"
ORDER_FILES = "order_files"

ORDER_HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

ORDER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDER_HEADERS_SCHEMA.fields]
LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders extract as loaded: nothing removed or repaired."""
    return read_table(spark, data_dir, ORDER_HEADERS, ORDER_HEADERS_SCHEMA)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items extract as loaded: nothing removed or repaired."""
    return read_table(spark, data_dir, ORDER_LINES, ORDER_LINES_SCHEMA)


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV extract files, one row per physical line."""
    return read_table(spark, data_dir, ORDER_FILES, ORDER_FILES_SCHEMA)
