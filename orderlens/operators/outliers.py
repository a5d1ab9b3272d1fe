"""Order lines whose quantity or price is far from what their product usually shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Holds quantities and unit prices alike.
VALUE = "decimal(20,2)"


def exact_medians(values: DataFrame, by: list[str]) -> DataFrame:
    """Twice the median of ``value`` for each group in ``by``, as an exact decimal.

    Equal values are counted before anything is sorted. Running totals over coarse
    ranges of values tell which range holds the middle; only the different values of
    that range are then put in order, so no task ever sorts a group of any size.
    Null values are left out; a group without others has no row.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy(*by, F.col("value").cast(VALUE).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Three leading digits and the magnitude, in the order of the values.
    size = F.floor(F.log10(F.greatest(F.abs(F.col("value")).cast("double"), F.lit(0.01)) * 100))
    head = F.floor(F.abs(F.col("value")).cast("double") * 100 / F.pow(F.lit(10.0), size - 2))
    counts = counts.withColumn("range", (F.signum(F.col("value").cast("double")) * (size * 10000 + head)).cast("long"))
    in_order = Window.partitionBy(*by).orderBy("range")
    ranges = (
        counts.groupBy(*by, "range")
        .agg(F.sum("n").alias("held"))
        .withColumn("upto", F.sum("held").over(in_order))
        .withColumn("total", F.sum("held").over(Window.partitionBy(*by)))
    )
    # The middle values are number (total + 1) div 2 and number total div 2 + 1.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    before = F.col("upto") - F.col("held")
    middle = ranges.where((F.col("upto") >= low) & (before < high)).select(*by, "range", before.alias("before"), low.alias("low"), high.alias("high"))
    within = Window.partitionBy(*by, "range").orderBy("value")
    placed = counts.join(middle, [*by, "range"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    reached = placed.groupBy(*by).agg(
        F.min(F.when(F.col("upto") >= F.col("low"), F.col("value"))).alias("lower"),
        F.min(F.when(F.col("upto") >= F.col("high"), F.col("value"))).alias("upper"),
    )
    return reached.select(*by, (F.col("lower") + F.col("upper")).alias("twice_median"))


def _far_off(value: str, twice_median: str, times: int) -> Column:
    """Whether ``value`` is at least ``times`` times, or at most that part of, a median above 0."""
    twice = F.col(value).cast(VALUE) * 2
    far = (twice >= F.col(twice_median) * times) | (twice * times <= F.col(twice_median))
    return F.coalesce(far & (F.col(twice_median) > 0), F.lit(False))


def line_value_outliers(lines: DataFrame, times: int = 10) -> DataFrame:
    """Lines whose quantity or unit price is ``times`` times off the product's median.

    Products are told apart by their text without case and outer spaces; lines
    without one are left out. Null values and medians of 0 or less are never off.

    Columns: ingest_seq, item_id, order_id, product, quantity, unit_price,
    usual_quantity, usual_price, quantity_off, price_off.
    """
    named = lines.where(F.col("product").isNotNull()).withColumn("name", F.lower(F.trim("product")))
    kinds = F.create_map(F.lit("quantity"), F.col("quantity").cast(VALUE), F.lit("price"), F.col("unit_price").cast(VALUE))
    medians = exact_medians(named.select("name", F.explode(kinds).alias("kind", "value")), ["name", "kind"])
    usual = medians.groupBy("name").agg(
        *(F.max(F.when(F.col("kind") == k, F.col("twice_median"))).alias(f"twice_{k}") for k in ("quantity", "price"))
    )
    judged = named.join(usual, "name").select(
        "ingest_seq",
        "item_id",
        "order_id",
        "product",
        "quantity",
        "unit_price",
        (F.col("twice_quantity").cast("double") / 2).alias("usual_quantity"),
        (F.col("twice_price").cast("double") / 2).alias("usual_price"),
        _far_off("quantity", "twice_quantity", times).alias("quantity_off"),
        _far_off("unit_price", "twice_price", times).alias("price_off"),
    )
    return judged.where("quantity_off OR price_off")
