"""Scratch space in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pharmalake.storage.folders import resolve_hadoop_path

CheckpointFn = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pharmalake-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/pharmalake-{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the scratch directory as Parquet.

    Unlike a cache, the result survives executor loss. Unlike an RDD checkpoint, it has size statistics for
    join planning and supports column pruning.
    """
    return _checkpoint_to_parquet(frame, new_scratch_path(frame.sparkSession, "step"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `materialize` that writes to a temporary directory, which is deleted on exit."""
    temp_dir = new_scratch_path(spark, "steps")
    try:
        yield lambda frame: _checkpoint_to_parquet(
            frame, f"{temp_dir}/{uuid.uuid4().hex}"
        )
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def _checkpoint_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
