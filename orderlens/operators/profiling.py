"""Profiles, null and duplicate checks, summaries and ordered views.

Each profile runs as a single aggregate per table (one scan, one tiny result),
then pivots the one wide row into one row per column with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY_SUM, ratio
from orderlens.functions.text import fold_text, normalize_status
from orderlens.session import new_run_folder


def _profiled(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each table, to confirm a load. Columns: table_name, n_rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def null_counts(df: DataFrame, exclude: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Nulls in every column, zero counts included. Empty text is not null.

    Columns: column_name, n_null.
    """
    cols = _profiled(df, exclude)
    wide = df.agg(*[_null_count(c).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "n_null")


def null_report(tables: Mapping[str, DataFrame], exclude: Sequence[str] = ("ingest_seq", "loaded_at")) -> DataFrame:
    """Per table, only the columns that have nulls, with the percentage of rows.

    Columns: table_name, column_name, n_null, pct.
    """
    parts = []
    for name, df in tables.items():
        cols = _profiled(df, exclude)
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[_null_count(c).alias(c) for c in cols])
        long = wide.unpivot(["_rows"], cols, "column_name", "n_null")
        parts.append(
            long.where(F.col("n_null") > 0).select(
                F.lit(name).alias("table_name"),
                "column_name",
                "n_null",
                (F.col("n_null").cast("double") / F.col("_rows") * F.lit(100.0)).alias("pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(df: DataFrame, exclude: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Each column's type and non-null count, with the table's row and column
    counts. Columns: column_name, dtype, non_null, n_rows, n_cols."""
    cols = _profiled(df, exclude)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols])
    long = wide.unpivot(["_rows"], cols, "column_name", "non_null")
    dtype = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])[F.col("column_name")]
    return long.select(
        "column_name",
        dtype.alias("dtype"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("_rows").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_cols"),
    )


def null_amount_count(orders: DataFrame) -> DataFrame:
    """Order records without a total, copies counted. Column: n_null."""
    return orders.agg(_null_count("total_amount").alias("n_null"))


def null_key_columns(orders: DataFrame) -> DataFrame:
    """Null customers, dates and statuses in one row, from one scan."""
    return orders.agg(
        _null_count("customer_id").alias("n_null_customer"),
        _null_count("order_date").alias("n_null_date"),
        _null_count("status").alias("n_null_status"),
    )


def _distinct_with_null(c: str) -> Column:
    # Distinct values where null counts as one value of its own.
    return F.count_distinct(c) + F.coalesce(F.max(F.when(F.col(c).isNull(), 1)), F.lit(0))


def surplus_rows(df: DataFrame, key: str, null_is_value: bool = True) -> DataFrame:
    """Rows beyond the first per key: rows minus distinct keys. With
    ``null_is_value`` all null keys count as one key; otherwise every row with a
    null key is surplus. Column: n_duplicates."""
    distinct = _distinct_with_null(key) if null_is_value else F.count_distinct(key)
    return df.agg((F.count(F.lit(1)) - distinct).cast("bigint").alias("n_duplicates"))


def duplicate_row_counts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Surplus rows per id for each (table, key). Columns: table_name, n_duplicates."""
    parts = [surplus_rows(df, key).select(F.lit(name).alias("table_name"), "n_duplicates") for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_excess(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows minus distinct non-null keys, the SQL count check."""
    return surplus_rows(orders, key, null_is_value=False)


def duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys occurring more than once, with how often. Columns: <key>, times."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)


def distinct_values(df: DataFrame, column: str = "status") -> DataFrame:
    """Distinct values of a column as written, null included."""
    return df.select(column).distinct()


def status_value_variants(orders: DataFrame) -> DataFrame:
    """Every raw status spelling with its count and normalized form.

    Columns: status, normalized, n_rows, is_exact.
    """
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
    norm = normalize_status("status")
    return counts.select("status", norm.alias("normalized"), "n_rows", (F.col("status") == norm).alias("is_exact"))


def text_value_variants(df: DataFrame, column: str) -> DataFrame:
    """Every spelling of a text column with its count, its folded form (case,
    surrounding spaces and accents ignored) and the canonical spelling of that
    form: its most frequent spelling, ties to the smallest. The window runs over
    distinct spellings only.

    Columns: <column>, folded, n_rows, canonical, is_canonical.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("folded", fold_text(column))
    w = Window.partitionBy("folded").orderBy(F.col("n_rows").desc(), F.col(column).asc())
    canonical = F.when(F.col("folded").isNotNull(), F.first(column).over(w))
    out = counts.withColumn("canonical", canonical)
    return out.select(column, "folded", "n_rows", "canonical", (F.col(column) == F.col("canonical")).alias("is_canonical"))


def _differs(c: str) -> Column:
    # True unless the column holds one single value over the group, where null
    # is a value of its own.
    some_null = F.count_if(F.col(c).isNull()) > 0
    some_value = F.count(c) > 0
    return (F.min(c) != F.max(c)) | (some_null & some_value)


def duplicate_conflicts(orders: DataFrame) -> DataFrame:
    """For each repeated order id: rows, distinct versions and which columns
    disagree between copies. One grouping on order_id; the per-column checks
    use min/max and null counts instead of distinct aggregates.

    Columns: order_id, n_rows, n_versions, differs_customer, differs_date,
    differs_total, differs_status.
    """
    version = F.struct("customer_id", "order_date", "total_amount", "status")
    return (
        orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(version).alias("n_versions"),
            F.coalesce(_differs("customer_id"), F.lit(False)).alias("differs_customer"),
            F.coalesce(_differs("order_date"), F.lit(False)).alias("differs_date"),
            F.coalesce(_differs("total_amount"), F.lit(False)).alias("differs_total"),
            F.coalesce(_differs("status"), F.lit(False)).alias("differs_status"),
        )
        .where(F.col("n_rows") > 1)
    )


def dataset_summary(orders: DataFrame) -> DataFrame:
    """Date range, record count, revenue and average ticket of raw orders.

    Columns: first_date, last_date, n_orders, revenue, avg_ticket.
    """
    return orders.agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
        ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_ticket"),
    )


def preview(df: DataFrame, n: int = 5, order_by: str = "ingest_seq") -> DataFrame:
    """The first ``n`` rows in load order (a top-k, not a full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort globally and number the rows 1..N in that order, without a window
    over one partition.

    The rows are range-partitioned and sorted within partitions; the id from
    ``monotonically_increasing_id`` carries the partition index in its upper
    bits and the row's place in the partition in its lower 33 bits. The
    stamped rows are written once to a fresh folder under the shared root and
    read back: the per-partition counts (one row per partition, broadcast as
    offsets) and the rows then come from the same files. Evaluating the range
    shuffle twice instead would sample its bounds twice, and on skewed keys
    Spark's resampling seed differs between the two evaluations.

    Rows equal in every sort key get a random last key, so a group of copies
    holding much of the table spreads over several range partitions instead
    of one task. Such rows must be interchangeable (copies), which the callers
    guarantee by sorting on the full identity of a row.
    """
    spark = df.sparkSession
    keys = [*order, F.col("_tie")]
    ordered = (
        df.withColumn("_tie", F.rand(seed=17))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("_tie")
        .withColumn("_id", F.monotonically_increasing_id())
    )
    folder = new_run_folder(spark, "positions")
    ordered.write.mode("errorifexists").parquet(folder)
    stamped = spark.read.parquet(folder).withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = stamped.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    out = stamped.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_id", "_part", "_local", "_offset"
    )


def sorted_orders(orders: DataFrame) -> DataFrame:
    """All order records sorted by date (nulls last), id and load position,
    with each row's 1-based position.

    Columns: position, order_id, order_date, total_amount, status, ingest_seq.
    """
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last(), F.col("ingest_seq").asc_nulls_last()]
    cols = ["order_id", "order_date", "total_amount", "status", "ingest_seq"]
    return with_position(orders.select(*cols), order).select("position", *cols)
