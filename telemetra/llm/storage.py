"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from telemetra.session import work_root


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: later steps survive lost executors without running
    the earlier ones again.
    """
    spark = frame.sparkSession
    path = f"{work_root(spark)}/telemetra/llm/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
