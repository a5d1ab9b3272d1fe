"""Raw CSV extract files: parsing, profiling and exactly-once loading.

The extracts arrive as text lines (``file_name``, ``loaded_at``,
``line_number``, ``line``). Line 1 of every file is its header; the header's
names bind the fields of the file's data lines by name, so extracts that list
their columns in another order load correctly.

Parsing runs entirely in Spark built-ins: fields are split on commas outside
double quotes, quotes are removed (a doubled quote is one quote), empty fields
and ``NA`` are null, and every value is typed with a strict pattern plus a
``try_`` conversion. A line that cannot be typed is quarantined with a reason
instead of failing the load or turning silently into nulls.

Loading is incremental and exactly-once. A load writes a batch of typed rows
and quarantined lines, then commits it by appending the batch's files to the
manifest. Readers only see batches named in the manifest, so a run stopped
before its commit leaves nothing visible and its files load again on restart,
while files already in the manifest are never loaded twice.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import BOM, file_kind, strip_bom, strip_cr
from orderlens.session import job_folder

# A comma that is followed by an even number of double quotes up to the end of
# the line lies outside any quoted field.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

NULL_TOKENS = ("", "NA")

# Typed-value patterns.
INTEGER_PATTERN = r"^(-?[0-9]+)(\.0+)?\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


@dataclass(frozen=True)
class Field:
    source: str  # header name in the extract
    target: str  # column name in the typed table
    kind: str  # 'id', 'int', 'date', 'money' or 'text'


# Header names of the orders and items extracts and the typed columns they fill.
ORDER_FIELDS = (
    Field("pedido_id", "order_id", "id"),
    Field("cliente_id", "customer_id", "id"),
    Field("data_pedido", "order_date", "date"),
    Field("valor_total", "total_amount", "money"),
    Field("status", "status", "text"),
)
ITEM_FIELDS = (
    Field("item_id", "item_id", "id"),
    Field("pedido_id", "order_id", "id"),
    Field("produto", "product", "text"),
    Field("categoria", "category", "text"),
    Field("quantidade", "quantity", "int"),
    Field("preco_unitario", "unit_price", "money"),
)
FIELDS = {"orders": ORDER_FIELDS, "items": ITEM_FIELDS}

# The column order each kind's extract is expected to have.
STANDARD_HEADER = {kind: ",".join(f.source for f in fields) for kind, fields in FIELDS.items()}

TYPES = {
    "id": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "money": T.DecimalType(18, 2),
    "text": T.StringType(),
}


def _clean_value(raw: Column) -> Column:
    """Remove surrounding quotes (a doubled quote inside is one quote), then
    map the null tokens to null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def _typed(value: Column, kind: str) -> Column:
    if kind == "text":
        return value
    if kind in ("id", "int"):
        digits = F.when(value.rlike(INTEGER_PATTERN), F.regexp_extract(value, INTEGER_PATTERN, 1))
        return digits.try_cast(TYPES[kind])
    if kind == "money":
        return F.when(value.rlike(DECIMAL_PATTERN), value).try_cast(TYPES[kind])
    if kind == "date":
        day = F.regexp_extract(value, DATE_PATTERN, 1)
        has_time = F.regexp_extract(value, DATE_PATTERN, 2) != ""
        as_day = F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date")
        time_ok = ~has_time | F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
        return F.when(value.rlike(DATE_PATTERN) & time_ok, as_day)
    raise ValueError(f"unknown field kind {kind}")


def split_fields(text: str | Column) -> Column:
    """The comma-separated fields of a line, quotes still in place. A line
    without a double quote splits on every comma, which gives the same fields
    as the quote-aware pattern without its look-ahead over the rest of the
    line at each comma."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.contains('"'), F.split(c, FIELD_SEPARATOR, -1)).otherwise(F.split(c, ",", -1))


def headers(files: DataFrame) -> DataFrame:
    """Each file's header names (line 1, without byte-order mark or carriage
    return). Columns: file_name, header."""
    return files.where(F.col("line_number") == 1).select(
        "file_name", F.split(strip_cr(strip_bom("line")), ",", -1).alias("header")
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once one trailing carriage
    return is removed. Adds column text."""
    return files.where(F.col("line_number") > 1).withColumn("text", strip_cr("line")).where(F.col("text") != "")


def parse_extract(files: DataFrame, kind: str) -> DataFrame:
    """Parse the data lines of one kind of extract ('orders' or 'items').

    Every data line yields one row: its typed columns, ``source_file``,
    ``line_number``, ``line`` and ``reason``, which is null for a valid line
    and otherwise names why the line is quarantined ('no_header',
    'missing_column', 'field_count' or 'invalid_<column>').

    The work is laid out in stages (split, pick by header position, clean,
    type, judge), each a projection over the previous one, so every regular
    expression runs once per field and the generated code stays small.
    """
    fields = FIELDS[kind]
    own = files.where(file_kind("file_name") == kind)
    rows = data_lines(own).join(headers(own), "file_name", "left")
    keep = [F.col("file_name").alias("source_file"), "line_number", "line", "loaded_at", "header"]
    has_all = F.lit(True)
    for f in fields:
        has_all = has_all & F.array_contains("header", F.lit(f.source))
    stage = rows.select(
        *keep,
        split_fields("text").alias("_parts"),
        has_all.alias("_has_all"),
        *[F.array_position("header", F.lit(f.source)).cast("int").alias("_pos_" + f.target) for f in fields],
    )
    base = ["source_file", "line_number", "line", "loaded_at", "header", "_parts", "_has_all"]
    stage = stage.select(*base, *[F.get(F.col("_parts"), F.col("_pos_" + f.target) - 1).alias("_raw_" + f.target) for f in fields])
    stage = stage.select(*base, *[_clean_value(F.col("_raw_" + f.target)).alias("_v_" + f.target) for f in fields])
    stage = stage.select(
        *base,
        *["_v_" + f.target for f in fields],
        *[_typed(F.col("_v_" + f.target), f.kind).alias(f.target) for f in fields],
    )
    checks = [
        F.when(F.col("_v_" + f.target).isNotNull() & F.col(f.target).isNull(), F.lit("invalid_" + f.target))
        for f in fields
    ]
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(~F.col("_has_all"), F.lit("missing_column"))
        .when(F.size("_parts") != F.size("header"), F.lit("field_count"))
        .otherwise(F.coalesce(*checks))
    )
    out = stage.select(
        *[f.target for f in fields],
        "source_file",
        "line_number",
        "line",
        "loaded_at",
        reason.alias("reason"),
    )
    # A generator boundary: a later filter on the outcome (valid or
    # quarantined) stays above the parsing instead of being pushed into it,
    # which would copy every typing expression into the filter condition.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def valid_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """The typed rows of valid lines, with source_file and line_number."""
    cols = [f.target for f in FIELDS[kind]]
    return parsed.where(F.col("reason").isNull()).select(*cols, "source_file", "line_number")


def raw_file_profile(files: DataFrame) -> DataFrame:
    """Profile each raw file before parsing: kind, line counts, blank and
    repeated lines, byte-order mark and whether the header has the standard
    column order.

    Columns: file_name, kind, loaded_at, n_lines, n_data, n_blank, n_repeated,
    has_bom, standard_order.
    """
    after_header = F.col("line_number") > 1
    text = strip_cr("line")
    is_data = after_header & (text != "")
    first = F.col("line_number") == 1
    agg = files.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_data).alias("n_data"),
        F.count_if(after_header & (text == "")).alias("n_blank"),
        F.count_distinct(F.when(is_data, text)).alias("_distinct_data"),
        F.max(F.when(first, F.col("line").startswith(BOM))).alias("_bom"),
        F.max(F.when(first, strip_cr(strip_bom("line")))).alias("_header"),
    )
    kind = file_kind("file_name")
    standard = (
        F.when(kind == "orders", F.col("_header") == F.lit(STANDARD_HEADER["orders"]))
        .when(kind == "items", F.col("_header") == F.lit(STANDARD_HEADER["items"]))
        .otherwise(F.lit(False))
    )
    return agg.select(
        "file_name",
        kind.alias("kind"),
        "loaded_at",
        "n_lines",
        "n_data",
        "n_blank",
        (F.col("n_data") - F.col("_distinct_data")).alias("n_repeated"),
        F.coalesce("_bom", F.lit(False)).alias("has_bom"),
        F.coalesce(standard, F.lit(False)).alias("standard_order"),
    )


def raw_extract_reconcile(files: DataFrame, tol: float = 0.05) -> DataFrame:
    """Check each valid orders line's stated total against the valid items
    lines, in any file, that name the same order.

    verdict: 'no_total' (null total), 'no_items' (no valid items line),
    'mismatch' (differs by more than ``tol``, compared as decimals) or 'match'.
    Columns: source_file, line_number, order_id, total_amount, items_amount,
    n_lines, verdict.
    """
    orders = valid_rows(parse_extract(files, "orders"), "orders").where(F.col("order_id").isNotNull())
    items = valid_rows(parse_extract(files, "items"), "items").where(F.col("order_id").isNotNull())
    sums = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_amount"),
        F.count(F.lit(1)).alias("_n"),
    )
    j = orders.join(sums, "order_id", "left")
    items_amount = F.coalesce("_amount", F.lit(0)).cast("decimal(38,2)")
    n_lines = F.coalesce("_n", F.lit(0)).cast("bigint")
    verdict = (
        F.when(F.col("total_amount").isNull(), F.lit("no_total"))
        .when(F.col("_n").isNull(), F.lit("no_items"))
        .when(F.abs(F.col("total_amount") - items_amount) > F.lit(tol).cast("decimal(18,2)"), F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return j.select(
        "source_file", "line_number", "order_id", "total_amount",
        items_amount.alias("items_amount"), n_lines.alias("n_lines"), verdict.alias("verdict"),
    )


# ---------------------------------------------------------------- loading

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_data", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("n_quarantined", T.LongType()),
        T.StructField("header_only", T.BooleanType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def rows_schema(kind: str) -> T.StructType:
    return T.StructType(
        [T.StructField(f.target, TYPES[f.kind]) for f in FIELDS[kind]]
        + [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_number", T.LongType()),
            T.StructField("batch_id", T.StringType()),
        ]
    )


COMMITS_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])


def source_key(path: str) -> str:
    """A short stable key for an input location, so each source keeps its own
    load state."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class ExtractStore:
    """The load state of one source of extract files: typed orders and items
    tables, quarantined lines and the manifest that commits each batch."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "ExtractStore":
        return cls(spark, job_folder(spark, f"extracts/{source_key(source)}"))

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def manifest(self) -> DataFrame:
        """Every committed file: one row per file name.

        A batch counts once its single commit row is there; what a stop left
        behind in the manifest before that is ignored.
        """
        entries = _read_or_empty(self.spark, self._path("manifest"), MANIFEST_SCHEMA)
        commits = _read_or_empty(self.spark, self._path("commits"), COMMITS_SCHEMA)
        return entries.join(commits, "batch_id", "left_semi").select(*MANIFEST_SCHEMA.fieldNames())

    def _committed(self, df: DataFrame) -> DataFrame:
        batches = self.manifest().select("batch_id").distinct()
        return df.join(batches, "batch_id", "left_semi")

    def rows(self, kind: str) -> DataFrame:
        """Typed rows of committed batches, without the batch column."""
        df = _read_or_empty(self.spark, self._path(f"{kind}_rows"), rows_schema(kind))
        return self._committed(df).drop("batch_id")

    def quarantine(self) -> DataFrame:
        df = _read_or_empty(self.spark, self._path("quarantine"), QUARANTINE_SCHEMA)
        return self._committed(df).drop("batch_id")

    def load(self, files: DataFrame) -> int:
        """Load every file not yet in the manifest, as one batch. Returns the
        number of files committed (0 when there was nothing new)."""
        done = self.manifest().select("file_name")
        new_names = files.select("file_name").distinct().join(done, "file_name", "left_anti")
        if new_names.isEmpty():
            return 0
        new_files = files.join(new_names, "file_name", "left_semi")
        batch = uuid.uuid4().hex
        parsed = {kind: parse_extract(new_files, kind).persist(StorageLevel.MEMORY_AND_DISK) for kind in FIELDS}
        try:
            quarantined = None
            outcome = None
            for kind, p in parsed.items():
                rows = p.where(F.col("reason").isNull()).select(
                    *[f.target for f in FIELDS[kind]], "source_file", "line_number", F.lit(batch).alias("batch_id")
                )
                rows.write.mode("append").parquet(self._path(f"{kind}_rows"))
                q = p.where(F.col("reason").isNotNull()).select(
                    "source_file", "line_number", "line", "reason", F.lit(batch).alias("batch_id")
                )
                quarantined = q if quarantined is None else quarantined.unionByName(q)
                o = p.groupBy(F.col("source_file").alias("file_name")).agg(
                    F.count_if(F.col("reason").isNull()).alias("n_valid"),
                    F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
                )
                outcome = o if outcome is None else outcome.unionByName(o)
            quarantined.write.mode("append").parquet(self._path("quarantine"))
            profile = raw_file_profile(new_files).join(outcome, "file_name", "left")
            entries = profile.select(
                "file_name",
                "kind",
                "loaded_at",
                "n_lines",
                "n_data",
                F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
                F.coalesce("n_quarantined", F.lit(0)).cast("bigint").alias("n_quarantined"),
                (F.col("n_data") == 0).alias("header_only"),
                F.lit(batch).alias("batch_id"),
            ).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                n = entries.count()
                if n:
                    entries.write.mode("append").parquet(self._path("manifest"))
                    # The commit: one row in one file, so it is there or it is not.
                    commit = self.spark.range(1).select(F.lit(batch).alias("batch_id"))
                    commit.coalesce(1).write.mode("append").parquet(self._path("commits"))
            finally:
                entries.unpersist()
            return n
        finally:
            for p in parsed.values():
                p.unpersist()
