"""Exact de-duplication with streaming state.

Documents arrive as a stream of digests. A keyed state on disk, which never
expires, holds per digest the identifier and the content locator of the
document that stays, and the number of copies. Because later documents only
ever raise these values, the stream can go on with new files at any time.

Equal digests are a claim, not proof: for every digest hit the full texts are
compared, and should different texts ever share a digest, they are grouped by
their text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.llm.frames import stored
from orderlens.session import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE = "spark.sql.streaming.stateStore."
#: State on disk. Without reserved file space, many small stores stay small.
STATE_CONF = {
    f"{STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}rocksdb.allowFAllocate": "false",
}


def normalized(text: Column) -> Column:
    """The text as compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def digest_state(arrivals: str, schema, spark, state_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the digest files in ``arrivals`` as far as they go.

    Returns the state: per digest ``keep_id``, ``keep_locator`` and
    ``group_size``. A second call with the same folder reads only new files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    kept = F.max(F.struct("doc_id", "locator"))
    state = (
        reader.parquet(arrivals).groupBy("digest").agg(kept.alias("kept"), F.count(F.lit(1)).alias("group_size"))
    )

    def write(changes: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a failure replaces its own files.
        changes.write.mode("overwrite").parquet(f"{state_folder}/changes/batch={batch_id}")

    stream = state.writeStream.outputMode("update").option("checkpointLocation", f"{state_folder}/checkpoint")
    stream = stream.foreachBatch(write).trigger(availableNow=True)
    # A stream keeps the settings it starts with; the session gets its own back.
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        query = stream.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    query.awaitTermination()
    # Both values only grow, so a digest's latest change is its largest.
    changes = spark.read.schema(state.schema).parquet(f"{state_folder}/changes")
    return (
        changes.groupBy("digest")
        .agg(F.max(F.struct("group_size", "kept")).alias("last"))
        .select("digest", "last.kept.doc_id", "last.kept.locator", "last.group_size")
        .toDF("digest", "keep_id", "keep_locator", "group_size")
    )


def exact_groups(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: ``doc_id``, ``digest``, ``keep_id``, ``keep_locator`` (the file
    the kept text was read from), ``group_size`` and ``kept``. Texts are equal
    when identical after lower-casing A-Z; a null text counts as empty. The
    largest id of a group stays; a null id stays only in a group without any
    other. Rows that repeat an id and its text are the same document and share
    its verdict. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = normalized(F.col(text_col))
    arrivals = docs.select(
        F.col(id_col).alias("doc_id"), digest(text).alias("digest"), F.input_file_name().alias("locator")
    )
    folder = new_run_folder(spark, "exact_dedup")
    arrivals.write.parquet(f"{folder}/arrivals")
    rows = spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals")
    state = digest_state(f"{folder}/arrivals", arrivals.schema, spark, f"{folder}/state", files_per_batch)
    state = stored(state, "exact_dedup_state")

    hits = state.where("group_size > 1").select("digest")
    texts = docs.select(F.col(id_col).alias("doc_id"), digest(text).alias("digest"), text.alias("text"))
    texts = texts.join(hits, "digest", "left_semi")
    differing = stored(
        texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high").select("digest"),
        "exact_dedup_collisions",
    )
    result = rows.drop("locator").join(state, "digest")
    if not differing.isEmpty():
        exact = texts.join(differing, "digest", "left_semi")
        groups = exact.groupBy("digest", "text").agg(
            F.max("doc_id").alias("keep_id"), F.lit(None).cast("string").alias("keep_locator"), F.count(F.lit(1)).alias("group_size")
        )
        regrouped = exact.join(groups, ["digest", "text"]).select(result.columns)
        result = result.join(differing, "digest", "left_anti").unionByName(regrouped)
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
