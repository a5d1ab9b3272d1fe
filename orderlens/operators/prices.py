"""The price that a product last sold at before each order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import MONEY


def price_in_effect(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Give every order line its product's nearest earlier price above 0.

    A line is dated by the earliest date of its order's records. Products are told apart
    by their text without case and outer spaces; lines of one follow each other by
    date, then ``ingest_seq``. Each product is searched month by month, and every month
    starts with the last price of the months before, so that a product with many lines
    is spread over many tasks.

    Columns: ingest_seq, sale_date, unit_price, previous_price, previous_date,
    price_used (the line's own price, or the previous one where it has none).
    """
    dates = orders.groupBy("order_id").agg(F.min("order_date").alias("sale_date"))
    dated = lines.join(dates, "order_id", "left").select(
        "ingest_seq",
        "sale_date",
        "unit_price",
        F.when(F.col("sale_date").isNotNull(), F.lower(F.trim("product"))).alias("name"),
        month_start("sale_date").alias("month"),
    )
    sold = F.when(F.col("unit_price") > 0, F.struct(F.col("unit_price").alias("price"), F.col("sale_date").alias("date")))
    comparable = dated.where("name IS NOT NULL").withColumn("sold", sold)

    last = F.max_by("sold", F.when(F.col("sold").isNotNull(), F.struct("sale_date", "ingest_seq")))
    earlier = Window.partitionBy("name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = comparable.groupBy("name", "month").agg(last.alias("last")).select(
        "name", "month", F.last("last", ignorenulls=True).over(earlier).alias("carried")
    )
    before = Window.partitionBy("name", "month").orderBy("sale_date", "ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        comparable.withColumn("within", F.last("sold", ignorenulls=True).over(before))
        .join(carried, ["name", "month"])
        .withColumn("previous", F.coalesce("within", "carried"))
    )
    others = dated.where("name IS NULL").withColumn("previous", F.lit(None).cast(f"struct<price: {MONEY}, date: date>"))
    both = found.select(*others.columns).unionByName(others)
    return both.select(
        "ingest_seq",
        "sale_date",
        "unit_price",
        F.col("previous.price").alias("previous_price"),
        F.col("previous.date").alias("previous_date"),
        F.coalesce("unit_price", "previous.price").alias("price_used"),
    )
