"""The stored tracking history written by the history sink."""

from pyspark.sql import DataFrame, SparkSession

from telemetra.schema import tracking_schema


def read_tracking_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the tracking history with its fixed schema."""
    return spark.read.schema(tracking_schema()).parquet(path)
