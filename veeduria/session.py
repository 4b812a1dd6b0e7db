"""Session-level helpers: the shared working folder of the cluster.

Jobs that cut lineage (iterative algorithms) or keep state (streams) need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; this module reads
that setting and never overrides it. Only when it is unset in a local-mode session (a
laptop or a test) does it fall back to a fresh local folder; on a cluster it refuses.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # a single-machine session: a local folder is reachable by every executor thread
        configured = tempfile.mkdtemp(prefix="veeduria-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's intermediate output."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/veeduria/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, **options) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage of iterative jobs, keeps costly steps from running again for every
    consumer, and survives the loss of executors. Both sides of a later join are then
    plain scans, so adaptive execution can split a hot key. ``options`` are those of the writer.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
