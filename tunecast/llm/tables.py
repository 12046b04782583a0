"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunecast.sources.tables import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back: what follows starts from the files.

    The files outlive lost executors, cut the lineage and give joins exact sizes to plan with.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
