"""Jobs over the raw CSV extract files: profile, parse, load and reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import audit, monthly_report
from orderlens.sources import extracts
from orderlens.sources.catalog import write_table
from orderlens.sources.tables import ORDER_FILES, order_files, table_path


def _store(spark: SparkSession, data_dir: str) -> extracts.ExtractStore:
    return extracts.ExtractStore.for_source(spark, table_path(data_dir, ORDER_FILES))


def load_extracts(spark: SparkSession, data_dir: str) -> extracts.ExtractStore:
    """Load every extract file not yet loaded and return the store."""
    store = _store(spark, data_dir)
    store.load(order_files(spark, data_dir))
    return store


def order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows from the orders extracts, bound by header name."""
    return load_extracts(spark, data_dir).rows("orders")


def item_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines from the items extracts, bound by header name."""
    return load_extracts(spark, data_dir).rows("items")


def extract_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: loaded, data lines, valid and quarantined lines."""
    return load_extracts(spark, data_dir).manifest().drop("batch_id")


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that could not be typed, with file, line number and reason."""
    return load_extracts(spark, data_dir).quarantine()


def extract_quality_audit(spark: SparkSession, data_dir: str, table_name: str = "extract_quality_findings") -> DataFrame:
    """The full quality scan of the extract files, stored as a findings table."""
    store = load_extracts(spark, data_dir)
    report = audit.extract_quality_audit(store.rows("orders"), store.rows("items"), store.manifest())
    return write_table(spark, report, table_name)


def audited_monthly_report(
    spark: SparkSession, data_dir: str, revenue_table: str = "extract_order_revenue", report_table: str = "audited_monthly_report"
) -> DataFrame:
    """From raw extract files to the monthly sales report in one run.

    Loads new files (lines that cannot be typed are quarantined), stores each order's
    revenue and the report as tables and returns the report.
    """
    store = load_extracts(spark, data_dir)
    revenue = monthly_report.extract_order_revenue(store.rows("orders"), store.rows("items"), store.manifest())
    report = monthly_report.audited_monthly_report(write_table(spark, revenue, revenue_table))
    return write_table(spark, report, report_table)


def raw_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: kind, line counts, blank and repeated lines, header."""
    return extracts.raw_file_profile(order_files(spark, data_dir))


def raw_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract order's stated total against its extract item lines."""
    return extracts.raw_extract_reconcile(order_files(spark, data_dir))


RAW_FILE_PROFILE_SQL = """
WITH f AS (
  SELECT file_name, loaded_at, line_number, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text,
         CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'pedidos_') THEN 'orders'
              WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'itens_pedido_') THEN 'items'
              ELSE 'other' END AS kind
  FROM order_files
),
g AS (
  SELECT file_name, kind, min(loaded_at) AS loaded_at, count(*) AS n_lines,
         count(*) FILTER (WHERE line_number > 1 AND text <> '') AS n_data,
         count(*) FILTER (WHERE line_number > 1 AND text = '') AS n_blank,
         count(DISTINCT CASE WHEN line_number > 1 AND text <> '' THEN text END) AS n_distinct,
         bool_or(CASE WHEN line_number = 1 THEN starts_with(line, chr(65279)) END) AS bom,
         max(CASE WHEN line_number = 1 THEN ltrim(text, chr(65279)) END) AS header
  FROM f GROUP BY file_name, kind
)
SELECT file_name, kind, loaded_at, n_lines, n_data, n_blank, n_data - n_distinct AS n_repeated,
       coalesce(bom, false) AS has_bom,
       coalesce(CASE WHEN kind = 'orders' THEN header = 'pedido_id,cliente_id,data_pedido,valor_total,status'
                     WHEN kind = 'items' THEN header = 'item_id,pedido_id,produto,categoria,quantidade,preco_unitario'
                     ELSE false END, false) AS standard_order
FROM g"""
