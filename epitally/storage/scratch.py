"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epitally.errors import EpitallyError
from epitally.storage.filesystem import escape_glob, join_path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder within the shared folder that `spark.checkpoint.dir` names."""
    return join_path(_get_checkpoint_dir(spark), "epitally", unique_name(purpose))


def unique_name(purpose: str) -> str:
    """Return a directory name that is prefixed with `purpose` and unique across runs."""
    return f"{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def materialize_counted(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize `frame` and return it with the row count observed during the write."""
    observation = Observation()
    df = materialize(frame.observe(observation, F.count("*").alias("n_rows")), purpose)
    return df, observation.get["n_rows"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise EpitallyError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epitally-"))
    return sc.getCheckpointDir()
