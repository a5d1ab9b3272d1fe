"""Physical tables in the catalog and their files.

Physical tables are written as Parquet into a fresh run folder under the shared
folder (``spark.checkpoint.dir``) and registered as external catalog tables.
Re-registering a name only repoints the catalog entry; files of earlier runs are
never touched, and a managed table of the same name is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import new_run_folder


def stored_rows(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _release_name(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    table = spark.catalog.getTable(name)
    if table.tableType == "TEMPORARY":
        spark.catalog.dropTempView(name)
    elif table.tableType == "EXTERNAL":
        # Dropping an external table removes only the catalog entry.
        spark.sql(f"DROP TABLE {name}")
    else:
        raise ValueError(f"table {name} exists as a {table.tableType} table; choose another name")


def write_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Store ``df`` as a physical Parquet table called ``name`` and return
    the stored table (a fresh scan of the written files)."""
    path = new_run_folder(spark, f"tables/{name}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _release_name(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
