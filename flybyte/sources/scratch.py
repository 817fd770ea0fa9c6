"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="flybyte-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage.

    The result survives executor loss and is unaffected by later changes to its source tables.
    """
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the named aggregate metrics observed during the write.

    Spark counts each task of a job's final stage once, so the metrics are exact even if tasks are retried.
    """
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def materialize_with_count(
    df: DataFrame, count_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Call `materialize_with_metrics` with one metric, by default the row count. Null is returned as 0."""
    materialized_df, metrics = materialize_with_metrics(
        df, (count("*") if count_expr is None else count_expr).alias("n")
    )
    return materialized_df, metrics["n"] or 0


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
