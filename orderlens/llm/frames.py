"""Helpers shared by the text operators: reading tables, adding computed columns
batch by batch and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

from orderlens.session import new_run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps
    before, and several readers share one computation.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_batch_columns(
    df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """Append the columns of ``schema``, computed by Arrow batch.

    All other columns pass through untouched; one that already has the name of
    a new column is replaced.
    """
    new = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    rest = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [batch.column(batch.schema.names.index(n)) for n in names]
            yield pa.RecordBatch.from_arrays([*held, *compute(batch)], names=[*names, *(f.name for f in new)])

    return df.mapInArrow(run, T.StructType([*rest, *new]))
