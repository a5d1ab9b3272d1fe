"""Orders that were entered twice under different order ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY_SUM, line_amount

ENTRY = ["product", "quantity", "unit_price", "n"]


def basket_entries(lines: DataFrame) -> DataFrame:
    """How often (``n``) each product, quantity and price stands in an order.

    Lines that repeat item id, product, quantity and price count once; product text
    is compared without case and outer spaces.
    """
    product = F.lower(F.trim("product")).alias("product")
    content = lines.where(F.col("order_id").isNotNull()).select("order_id", "item_id", product, "quantity", "unit_price")
    return content.distinct().groupBy("order_id", "product", "quantity", "unit_price").agg(F.count(F.lit(1)).alias("n"))


def double_entered_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders of one customer and day with equal baskets.

    Customer and day are those of the order's first record in load order. Orders are
    first grouped by a fingerprint of the basket that doesn't depend on the order of
    its lines. Then each is compared, entry by entry, with the first order of its
    group, so no two other orders are ever compared.

    Columns: order_id, customer_id, order_date, first_order_id, n_orders,
    basket_value.
    """
    entries = basket_entries(lines)
    hashes = [F.xxhash64(*ENTRY), F.xxhash64(F.lit(1), *ENTRY)]
    value = F.sum(F.col("n") * line_amount())
    baskets = entries.groupBy("order_id").agg(
        F.struct(F.count(F.lit(1)).alias("size"), *(F.bit_xor(h).alias(f"h{i}") for i, h in enumerate(hashes))).alias("print"),
        F.coalesce(value, F.lit(0)).cast(MONEY_SUM).alias("basket_value"),
    )
    first = orders.groupBy("order_id").agg(F.min_by(F.struct("customer_id", "order_date"), "ingest_seq").alias("first")).select("order_id", "first.*")
    placed = first.where("customer_id IS NOT NULL AND order_date IS NOT NULL").join(baskets, "order_id")
    group = ["customer_id", "order_date", "print"]
    alike = placed.groupBy(*group).agg(F.min("order_id").alias("first_order_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = placed.join(alike, group)

    # Equal baskets have all entries in common.
    own = entries.join(members.select("order_id", "first_order_id"), "order_id")
    others = entries.select(F.col("order_id").alias("first_order_id"), *(F.col(c).alias(f"first_{c}") for c in ENTRY))
    equal = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ENTRY))
    shared = own.join(others, (own["first_order_id"] == others["first_order_id"]) & equal).groupBy("order_id").agg(F.count(F.lit(1)).alias("shared"))
    confirmed = members.join(shared, "order_id").where("shared = print.size")
    sizes = confirmed.groupBy("first_order_id").agg(F.count(F.lit(1)).alias("n_orders")).where("n_orders > 1")
    return confirmed.join(sizes, "first_order_id").select(
        "order_id", "customer_id", "order_date", "first_order_id", "n_orders", "basket_value"
    )
