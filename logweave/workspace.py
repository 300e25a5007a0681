"""Shared working folders for written tables, reports and checkpoints.

Jobs that store intermediate tables, reports or streaming checkpoints place them
under the shared folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session. Only a local session without it gets a private
temporary folder; on a cluster a machine-local folder would not survive the loss
of an executor, so the setting is required there.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, making sure Spark checkpoints use it."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="logweave-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_folder(spark)}/logweave/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into the shared checkpoint folder and cut its lineage.

    Used before writing a small result to several places, and so that a job that
    must fail does so before any output is written.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    The table is columnar, so later steps read only the columns they need, and it is safe
    against lost executors. It is removed when the application ends.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
