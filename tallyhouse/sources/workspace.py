"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_observe(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and collect a count or sum metric in the same pass, avoiding an extra job."""
    observed_df = df.observe("measured", metric)
    checkpointed_df = materialize(observed_df)
    # Read the metric from the query plan: ``Observation`` waits for an event that a busy listener bus may drop.
    return (
        checkpointed_df,
        observed_df._jdf.queryExecution().observedMetrics().apply("measured").get(0)
        or 0,
    )
