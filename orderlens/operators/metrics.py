"""Sales metrics: revenue, tickets, status shares, prices, units and the
month-over-month price/volume and category diagnoses.

Three populations are kept apart on purpose, because the figures are not meant
to agree:

- cleaned orders (first record per id, then records with a total) for the
  exploration metrics: ``total_revenue``, ``status_counts``,
  ``revenue_by_month_number``;
- raw orders for the audit and dashboard figures;
- approved orders joined to their lines for item revenue. A record present
  twice counts its lines twice, as the join-then-group definition implies.

Pair-based sums use the per-order line totals of ``integrity`` so that the join
emits one row per order record; the results equal grouping the raw pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import MONEY_SUM, ratio
from orderlens.functions.text import fold_text, normalize_status
from orderlens.operators.cleaning import APPROVED, CANCELLED, filter_status
from orderlens.operators.integrity import (
    ORDER_TUPLE,
    keyed,
    order_category_totals,
    order_line_totals,
)
from orderlens.operators.profiling import text_value_variants

PRICE_VOLUME_TOLERANCE = 0.05


def total_revenue(cleaned: DataFrame) -> DataFrame:
    """Sum of stored totals over cleaned orders, every status. Column: revenue."""
    return cleaned.agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))


def status_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned orders per non-null status as written. Columns: status, n_orders."""
    return cleaned.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n_orders"))


def product_units(lines: DataFrame) -> DataFrame:
    """Units per product over all raw lines, orphans included; 0 when every
    quantity is null. Columns: product, units."""
    return (
        lines.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )


def revenue_by_month_number(cleaned: DataFrame) -> DataFrame:
    """Cleaned revenue per calendar month number 1-12, years merged.

    Columns: month_number, revenue.
    """
    return (
        cleaned.where(F.col("order_date").isNotNull())
        .groupBy(F.month("order_date").cast("int").alias("month_number"))
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    )


def monthly_order_count(orders: DataFrame) -> DataFrame:
    """Records per month on raw orders; undated records form the null month.

    Columns: month, n_orders.
    """
    return orders.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_orders"))


def monthly_cancellation_rate(orders: DataFrame, status: str = CANCELLED) -> DataFrame:
    """Share of records per month whose status is exactly ``status``; null
    statuses and repeats count in the denominator. Columns: month, rate."""
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        ratio(F.count_if(F.col("status") == F.lit(status)), F.count(F.lit(1))).alias("rate")
    )


def _approved_with_totals(orders: DataFrame, lines: DataFrame, status: str) -> DataFrame:
    # Approved order records joined to their per-order line totals.
    return keyed(filter_status(orders, status)).join(order_line_totals(lines), "order_id")


def monthly_revenue(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Item revenue of ``status`` orders per month; the null month is kept.

    Columns: month, revenue.
    """
    j = _approved_with_totals(orders, lines, status)
    return j.groupBy(month_start("order_date").alias("month")).agg(F.sum("items_amount").cast(MONEY_SUM).alias("revenue"))


def monthly_avg_price(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Unweighted mean unit price per month over all (record, line) pairs, every
    status. Columns: month, avg_price."""
    j = keyed(orders).join(order_line_totals(lines), "order_id")
    return j.groupBy(month_start("order_date").alias("month")).agg(
        ratio(F.sum("price_sum"), F.sum("price_n")).alias("avg_price")
    )


def customer_avg_ticket(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved item revenue over distinct approved orders with lines, per
    customer; repeated records inflate the revenue but not the divisor.

    Columns: customer_id, avg_ticket.
    """
    j = _approved_with_totals(orders, lines, status)
    return j.groupBy("customer_id").agg(
        ratio(F.sum("items_amount"), F.count_distinct("order_id")).alias("avg_ticket")
    )


def monthly_category_revenue(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved item revenue per month and category as written, joining before
    grouping. Columns: month, category, revenue."""
    j = keyed(filter_status(orders, status)).join(order_category_totals(lines), "order_id")
    return j.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.sum("items_amount").cast(MONEY_SUM).alias("revenue")
    )


def top_customers(orders: DataFrame, lines: DataFrame, k: int = 10, status: str = APPROVED) -> DataFrame:
    """The ``k`` customers with the highest approved item revenue.

    Ranked by revenue descending with null revenue first, ties by customer id
    ascending with the null customer last. A top-k: each partition keeps only
    its best ``k`` before the final merge. Columns: rank, customer_id, revenue.
    """
    j = _approved_with_totals(orders, lines, status)
    per_customer = j.groupBy("customer_id").agg(F.sum("items_amount").cast(MONEY_SUM).alias("revenue"))
    order = [F.col("revenue").desc_nulls_first(), F.col("customer_id").asc_nulls_last()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "revenue")


def _approved_tuples(orders: DataFrame, status: str) -> DataFrame:
    # Distinct approved order tuples. Those without lines drop out in the inner
    # join to the lines that follows every use.
    return keyed(filter_status(orders, status)).select(*ORDER_TUPLE).distinct()


def corrected_monthly_revenue(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved revenue per month read from the corrected per-order revenue.

    It sums each corrected row's revenue, so it always equals
    ``monthly_revenue``. Columns: month, revenue.
    """
    return monthly_revenue(orders, lines, status)


def corrected_monthly_units(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved units per month, corrected rows joined back to their lines;
    identical record copies count once. Columns: month, units."""
    j = _approved_tuples(orders, status).join(order_line_totals(lines), "order_id")
    return j.groupBy(month_start("order_date").alias("month")).agg(F.sum("units").cast("bigint").alias("units"))


def corrected_monthly_avg_price(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved unweighted mean unit price per month through the corrected rows.

    Columns: month, avg_price.
    """
    j = _approved_tuples(orders, status).join(order_line_totals(lines), "order_id")
    return j.groupBy(month_start("order_date").alias("month")).agg(
        ratio(F.sum("price_sum"), F.sum("price_n")).alias("avg_price")
    )


def corrected_category_revenue(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved revenue per month and category through the corrected rows, so
    identical order copies count once. Columns: month, category, revenue."""
    j = _approved_tuples(orders, status).join(order_category_totals(lines), "order_id")
    return j.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.sum("items_amount").cast(MONEY_SUM).alias("revenue")
    )


def dashboard_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, order volume and average ticket per month and over the whole
    period, in one rollup.

    Month rows cover dated records; the total row (month null, is_total true)
    covers every record, undated ones included.
    Columns: month, is_total, revenue, n_orders, avg_ticket.
    """
    r = orders.withColumn("month", month_start("order_date")).rollup("month").agg(
        F.grouping("month").alias("_g"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
        ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_ticket"),
    )
    is_total = F.col("_g") == 1
    return r.where(is_total | F.col("month").isNotNull()).select(
        "month", is_total.alias("is_total"), "revenue", "n_orders", "avg_ticket"
    )


def status_rates(orders: DataFrame) -> DataFrame:
    """Share of records in each status as written, null as its own status.

    Columns: status, n_orders, rate.
    """
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("n_orders"))
    # The window runs over one row per distinct status, not over the orders.
    return counts.withColumn("rate", ratio("n_orders", F.sum("n_orders").over(Window.partitionBy())))


def monthly_status_rates(orders: DataFrame) -> DataFrame:
    """Share of each month's records in each status as written.

    Null is a status of its own, and undated records form the null month. The
    rates of a month sum to 1. Columns: month, status, n_orders, rate.
    """
    counts = orders.groupBy(month_start("order_date").alias("month"), "status").agg(F.count(F.lit(1)).alias("n_orders"))
    # The window runs over one row per month and status, not over the orders.
    return counts.withColumn("rate", ratio("n_orders", F.sum("n_orders").over(Window.partitionBy("month"))))


def price_volume_effects(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Split each month's change in approved revenue by its causes.

    Identical order copies count once; lines without a quantity or price are
    left out. Against the preceding calendar month:

    - ``volume_effect``: the change in units, at the previous average price;
    - ``price_effect``: for products sold in both months, today's units times
      the change of their average price;
    - ``mix_effect``: the rest, from units moving between dearer and cheaper
      products.

    All are null if the preceding month has no sales, the effects also if its
    units are not above zero.
    Columns: month, revenue, revenue_change, price_effect, volume_effect, mix_effect.
    """
    sold = lines.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    approved = _approved_tuples(orders, status).where(F.col("order_date").isNotNull())
    cells = (
        approved.join(keyed(sold).select("order_id", "product", "quantity", "unit_price"), "order_id")
        .groupBy(month_start("order_date").alias("month"), "product")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("amount"), F.sum("quantity").alias("units"))
    )
    # Each cell counts for its own month and, as the previous one, for the next.
    roles = F.explode(F.array(F.struct(F.col("month").alias("m"), F.lit(True).alias("own")), F.struct(F.add_months("month", 1).alias("m"), F.lit(False).alias("own"))))
    own, before = F.col("r.own"), ~F.col("r.own")
    products = cells.withColumn("r", roles).groupBy(F.col("r.m").alias("month"), "product").agg(
        F.sum(F.when(own, F.col("amount"))).alias("amount"),
        F.sum(F.when(own, F.col("units"))).alias("units"),
        F.sum(F.when(before, F.col("amount"))).alias("old_amount"),
        F.sum(F.when(before, F.col("units"))).alias("old_units"),
    )
    amount, old_amount = F.col("amount").cast("double"), F.col("old_amount").cast("double")
    repriced = F.when(
        (F.col("units") > 0) & (F.col("old_units") > 0), amount - F.col("units") * old_amount / F.col("old_units")
    )
    months = products.groupBy("month").agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.sum("old_amount").cast(MONEY_SUM).alias("old_revenue"),
        F.sum("units").alias("units"),
        F.sum("old_units").alias("old_units"),
        F.coalesce(F.sum(repriced), F.lit(0.0)).alias("repriced"),
    )
    comparable = F.col("old_units") > 0
    change = (F.col("revenue") - F.col("old_revenue")).cast(MONEY_SUM)
    volume = F.when(
        comparable, (F.col("units") - F.col("old_units")) * F.col("old_revenue").cast("double") / F.col("old_units")
    )
    out = months.where(F.col("revenue").isNotNull()).select(
        "month",
        "revenue",
        change.alias("revenue_change"),
        F.when(comparable, F.col("repriced")).alias("price_effect"),
        volume.alias("volume_effect"),
    )
    return out.withColumn("mix_effect", F.col("revenue_change").cast("double") - F.col("volume_effect") - F.col("price_effect"))


def price_volume_diagnosis(
    orders: DataFrame, lines: DataFrame, tol: float = PRICE_VOLUME_TOLERANCE, status: str = APPROVED
) -> DataFrame:
    """Did approved revenue move by price, by volume, or both?

    Per month of dated approved corrected rows: units and unweighted mean
    price, each compared with the preceding calendar month. 'red_alert' when
    both fell by more than ``tol``, 'commercial' when only the price fell,
    'demand' when only units fell, else 'none'.

    Columns: month, price_change, units_change, diagnosis.
    """
    c = _approved_tuples(orders, status).where(F.col("order_date").isNotNull())
    j = c.join(order_line_totals(lines), "order_id")
    m = j.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("units").alias("units"),
        ratio(F.sum("price_sum"), F.sum("price_n")).alias("avg_price"),
    )
    w = Window.orderBy("month")
    prev_ok = F.lag("month").over(w) == F.add_months("month", -1)
    m = (
        m.withColumn("_prev_ok", prev_ok)
        .withColumn("_prev_price", F.lag("avg_price").over(w))
        .withColumn("_prev_units", F.lag("units").over(w))
    )
    price_change = F.when(F.col("_prev_ok"), ratio("avg_price", "_prev_price") - 1)
    units_change = F.when(F.col("_prev_ok"), ratio("units", "_prev_units") - 1)
    m = m.withColumn("price_change", price_change).withColumn("units_change", units_change)
    # Rounded, so that a fall of exactly ``tol`` does not count as more than it.
    price_down = F.coalesce(F.round("price_change", 12) < -tol, F.lit(False))
    units_down = F.coalesce(F.round("units_change", 12) < -tol, F.lit(False))
    diagnosis = (
        F.when(price_down & units_down, F.lit("red_alert"))
        .when(price_down, F.lit("commercial"))
        .when(units_down, F.lit("demand"))
        .otherwise(F.lit("none"))
    )
    return m.select("month", "price_change", "units_change", diagnosis.alias("diagnosis"))


def category_decline(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Rank, per month, the categories whose approved revenue fell from the
    previous calendar month.

    Revenue per (month, category) comes from dated approved corrected rows
    joined to their lines. A category without sales in a month counts as 0
    there. Each month's revenue is added to its own change and taken from the next
    month's, so a decline to nothing shows without a month × category grid. Months
    are those with any sale, also of lines without a category.
    decline_rank = 1 + number of categories that month with a smaller delta.

    Columns: month, category, delta, decline_rank.
    """
    c = _approved_tuples(orders, status).where(F.col("order_date").isNotNull())
    revenue = c.join(order_category_totals(lines), "order_id").groupBy(month_start("order_date").alias("month"), "category").agg(
        F.coalesce(F.sum("items_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue")
    )
    own = F.struct("month", F.col("revenue").alias("change"), F.lit(True).alias("sold"))
    following = F.struct(
        F.add_months("month", 1).alias("month"), (-F.col("revenue")).cast(MONEY_SUM).alias("change"), F.lit(False).alias("sold")
    )
    changes = revenue.select("category", F.explode(F.array(own, following)).alias("part")).groupBy("part.month", "category").agg(
        F.sum("part.change").cast(MONEY_SUM).alias("delta"), F.max("part.sold").alias("sold")
    )
    # From here on there is one row per month and category.
    in_month = Window.partitionBy("month")
    judged = changes.withColumn("sold", F.max("sold").over(in_month)).withColumn("first", F.min("month").over(Window.partitionBy()))
    d = judged.where("sold AND month > first AND category IS NOT NULL AND delta < 0")
    rank = F.rank().over(in_month.orderBy("delta")).cast("int")
    return d.select("month", "category", "delta", rank.alias("decline_rank"))


# Defaults of the concentration report: the size of the top group, the
# month share from which a single customer counts as hot, and the number of
# hash buckets a month's customers are spread over before the final ranking.
TOP_CUSTOMERS_K = 10
HOT_CUSTOMER_SHARE = 0.05
RANK_BUCKETS = 64


def customer_concentration(
    orders: DataFrame,
    lines: DataFrame,
    k: int = TOP_CUSTOMERS_K,
    hot_share: float = HOT_CUSTOMER_SHARE,
    status: str = APPROVED,
    buckets: int = RANK_BUCKETS,
) -> DataFrame:
    """Per month, how much of the approved revenue its largest customers hold,
    so that one heavy buyer is not mistaken for a market change.

    Revenue is line revenue of dated approved corrected rows (identical order
    copies count once). ``revenue`` and ``n_customers`` cover every such row;
    the null customer adds to the revenue but is never ranked. A customer is
    hot when it holds at least ``hot_share`` of the month's revenue. Ranking is
    by revenue descending, ties by customer id.

    Plan: revenue per (month, customer); the one-row-per-month totals are
    joined back (AQE broadcasts them once their measured size allows), which
    marks the hot customers exactly. A ranking window per (month, hash bucket
    of the customer) keeps each bucket's best ``k``, so no month's customers
    meet in one task, and one aggregate per month then counts the hot
    customers and collects the at most ``k × buckets`` survivors, from which
    the month's top ``k`` are read.

    Columns: month, revenue, n_customers, top_customer_id, top_share,
    top_k_share, n_hot, hot_share.
    """
    c = _approved_tuples(orders, status).where(F.col("order_date").isNotNull())
    j = c.join(order_line_totals(lines).select("order_id", "items_amount"), "order_id")
    per = j.groupBy(month_start("order_date").alias("month"), "customer_id").agg(
        F.coalesce(F.sum("items_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue")
    )
    totals = per.groupBy("month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("_month_revenue"), F.count("customer_id").alias("_n_customers")
    )
    # The share stays decimal, so a customer exactly at the threshold counts.
    floor = F.col("_month_revenue") * F.lit(str(hot_share)).cast("decimal(10,6)")
    buyer = F.col("customer_id").isNotNull()
    hot = buyer & (F.col("_month_revenue") > 0) & (F.col("revenue") >= floor)
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    rank = F.row_number().over(Window.partitionBy("month", "_bucket").orderBy(*order))
    ranked = (
        per.join(totals, "month")
        .withColumn("_hot", hot)
        .withColumn("_bucket", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))
        .withColumn("_rank", rank)
    )
    # Sorting (-revenue, customer_id) ascending is revenue descending, ties by id.
    survivor = F.when(buyer & (F.col("_rank") <= k), F.struct((-F.col("revenue")).alias("neg"), "customer_id", "revenue"))
    months = ranked.groupBy("month").agg(
        F.first("_month_revenue").alias("revenue"),
        F.first("_n_customers").alias("n_customers"),
        F.count_if("_hot").alias("n_hot"),
        F.coalesce(F.sum(F.when(F.col("_hot"), F.col("revenue"))), F.lit(0)).alias("_hot_revenue"),
        F.slice(F.sort_array(F.collect_list(survivor)), 1, k).alias("_top"),
    )
    top_k_revenue = F.aggregate(
        "_top", F.lit(0).cast(MONEY_SUM), lambda acc, x: (acc + x["revenue"]).cast(MONEY_SUM)
    )
    first = F.get(F.col("_top"), 0)
    return months.select(
        "month",
        "revenue",
        "n_customers",
        first["customer_id"].alias("top_customer_id"),
        ratio(first["revenue"], "revenue").alias("top_share"),
        ratio(F.when(F.size("_top") > 0, top_k_revenue), "revenue").alias("top_k_share"),
        "n_hot",
        ratio("_hot_revenue", "revenue").alias("hot_share"),
    )


def category_revenue_folded(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Approved item revenue per month and folded category: spellings that
    differ only in case, surrounding spaces or accents are one category.

    The population is that of ``monthly_category_revenue`` (approved records
    joined to their lines, repeats counted again), so each folded row is the
    sum of the raw-spelling rows it merges. The revenue is first summed per
    (month, spelling), then per folded form, so the second grouping runs on
    spelling-sized rows. ``category`` is the canonical spelling of the folded
    form over all lines (its most frequent spelling, ties to the smallest).

    Columns: month, category, folded, n_spellings, revenue.
    """
    j = keyed(filter_status(orders, status)).join(order_category_totals(lines), "order_id")
    per_spelling = j.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.sum("items_amount").alias("revenue")
    )
    folded = per_spelling.groupBy("month", fold_text("category").alias("folded")).agg(
        F.count(F.lit(1)).cast("int").alias("n_spellings"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    canonical = (
        text_value_variants(lines, "category")
        .where(F.col("is_canonical"))
        .select("folded", F.col("canonical").alias("category"))
    )
    return folded.join(canonical, "folded", "left").select("month", "category", "folded", "n_spellings", "revenue")


def approved_revenue_status_gap(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Per month, approved item revenue with the status compared exactly and
    with case and surrounding spaces ignored, and the revenue the exact
    comparison leaves out.

    Same population as ``monthly_revenue`` (records joined to their per-order
    line totals, repeats counted again), read in one join: the records whose
    normalized status matches, each flagged by whether it also matches exactly.

    Columns: month, n_exact, n_folded, revenue_exact, revenue_folded, gap.
    """
    folded = keyed(orders).where(normalize_status("status") == F.lit(status))
    j = folded.withColumn("_exact", F.col("status") == F.lit(status)).join(
        order_line_totals(lines).select("order_id", "items_amount"), "order_id"
    )
    exact_amount = F.when(F.col("_exact"), F.col("items_amount"))
    m = j.groupBy(month_start("order_date").alias("month")).agg(
        F.count_if("_exact").alias("n_exact"),
        F.count(F.lit(1)).alias("n_folded"),
        F.sum(exact_amount).cast(MONEY_SUM).alias("revenue_exact"),
        F.sum("items_amount").cast(MONEY_SUM).alias("revenue_folded"),
    )
    gap = (F.coalesce("revenue_folded", F.lit(0)) - F.coalesce("revenue_exact", F.lit(0))).cast(MONEY_SUM)
    return m.select("month", "n_exact", "n_folded", "revenue_exact", "revenue_folded", gap.alias("gap"))


def duplicate_revenue_inflation(orders: DataFrame, lines: DataFrame, status: str = APPROVED) -> DataFrame:
    """Per month of dated records, how much approved item revenue repeated
    order records add when lines are joined before grouping.

    ``revenue_joined`` is the join-then-group figure of ``monthly_revenue``
    (a record stored twice counts its lines twice); ``revenue_distinct``
    counts identical copies once, through the corrected rows joined back to
    their lines. Both sum per-order line totals, so each join emits one row
    per record; the two month tables are joined at the end.

    Columns: month, revenue_joined, revenue_distinct, inflation, inflation_share.
    """
    totals = order_line_totals(lines).select("order_id", "items_amount")
    dated = F.col("order_date").isNotNull()
    joined = keyed(filter_status(orders, status)).where(dated).join(totals, "order_id")
    distinct = _approved_tuples(orders, status).where(dated).join(totals, "order_id")
    month = month_start("order_date").alias("month")
    a = joined.groupBy(month).agg(F.sum("items_amount").cast(MONEY_SUM).alias("revenue_joined"))
    b = distinct.groupBy(month).agg(F.sum("items_amount").cast(MONEY_SUM).alias("revenue_distinct"))
    inflation = (F.coalesce("revenue_joined", F.lit(0)) - F.coalesce("revenue_distinct", F.lit(0))).cast(MONEY_SUM)
    return (
        a.join(b, "month", "full_outer")
        .withColumn("inflation", inflation)
        .select(
            "month",
            "revenue_joined",
            "revenue_distinct",
            "inflation",
            ratio("inflation", "revenue_joined").alias("inflation_share"),
        )
    )
