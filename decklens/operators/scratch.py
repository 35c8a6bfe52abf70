"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from decklens.session import with_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Shuffle files are no longer needed once a table is written, so clean them up immediately to free executor disk.
TABLE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="decklens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but gives the planner the true size, so estimation errors do not compound in join loops."""
    return write_table(frame, new_scratch_path(frame.sparkSession, "table"))


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet and read it back. `path` must not already exist."""
    with_settings(frame, TABLE_SETTINGS).write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `scratch_table` that writes to a temporary directory, which is deleted on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    try:
        yield lambda frame: write_table(frame, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics over the checkpointed rows."""
    checkpointed_df = checkpoint(frame)
    [metrics_row] = checkpointed_df.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).collect()
    return checkpointed_df, metrics_row.asDict()
