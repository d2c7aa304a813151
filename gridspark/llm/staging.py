"""Intermediate tables in the cluster's shared folder, so that lost executors never restart a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridspark.session import output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back from there."""
    path = output_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
