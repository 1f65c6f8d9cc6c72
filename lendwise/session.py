"""Session helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and
    registered; on a cluster the setting is required, because a machine-local
    folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lendwise-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/lendwise/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder, in files of even size, and read it back."""
    path = new_run_dir(df.sparkSession, purpose)
    df.hint("rebalance").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
