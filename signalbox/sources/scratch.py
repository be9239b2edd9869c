"""Materialize intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from signalbox.sources.files import HadoopFolder, escape_glob_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted when the Spark application exits."""
    return HadoopFolder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"signalbox-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage like ``checkpoint()`` and also gives Spark accurate size statistics, so
    the next iteration of a loop broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(scratch_dir))


def materialize_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute one aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("value")))
    return materialized_df, observation.get["value"]
