"""Sets of products that are often bought in one order."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.catalog import stored_rows


def bought_together(lines: DataFrame, min_orders: int = 5, min_share: str = "0.001") -> DataFrame:
    """Every set of two or more products contained in at least ``min_orders`` orders and
    at least the share ``min_share`` of all orders.

    Products are compared without case and outer spaces; repeated lines and quantities
    don't matter. A product below the limits can't be part of such a set, so it is left
    out before orders are gathered. What remains of an order is then at most the
    frequent products, whose number the share bounds, however many lines the order has.

    Columns: products (in code point order), n_orders, lift (how many times more often
    than if the products were bought independently).
    """
    product = F.lower(F.trim("product")).alias("product")
    bought = stored_rows(lines.where("order_id IS NOT NULL AND product IS NOT NULL").select("order_id", product).distinct(), "baskets")
    n_baskets = bought.select(F.count_distinct("order_id")).first()[0]
    limit = max(min_orders, math.ceil(Decimal(min_share) * n_baskets))
    frequent = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= limit)
    # At most 1 / min_share products for each product of an average order, so they can be sent.
    baskets = stored_rows(
        bought.join(F.broadcast(frequent), "product").groupBy("order_id").agg(F.collect_list("product").alias("items")).where("size(items) > 1").select("items"),
        "baskets",
    )
    # Half an order less than the limit, so that rounding can't move it.
    share = min(1.0, (limit - 0.5) / max(baskets.count(), 1))
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    sets = sets.where((F.size("items") > 1) & (F.col("freq") >= limit)).select(F.array_sort("items").alias("products"), F.col("freq").alias("n_orders"))

    shares = frequent.agg(F.map_from_entries(F.collect_list(F.struct("product", F.col("n") / n_baskets))).alias("shares"))
    by_chance = F.aggregate("products", F.lit(1.0), lambda chance, p: chance * F.element_at("shares", p))
    return sets.crossJoin(F.broadcast(shares)).select("products", "n_orders", (F.col("n_orders") / n_baskets / by_chance).alias("lift"))
