"""Session helpers: shared work folder, materialisation and size-checked broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a derived lookup table is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stream state and staged tables.

    The folder is the session's ``spark.checkpoint.dir`` (or the checkpoint
    folder already set on the SparkContext).  Only a local session without one
    gets a fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            root = tempfile.mkdtemp(prefix="pluvio-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/pluvio/{job}/{uuid.uuid4().hex}"


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back.

    The written table cuts the lineage: later stages reread it instead of
    repeating the work, also after an executor is lost.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Checkpoint a derived table and mark it for broadcast only when it is small.

    The reliable checkpoint cuts the lineage so the table is computed once;
    its row count is then known, and only a table with at most ``max_rows``
    rows gets the broadcast hint.  A larger one is left to a shuffle join.
    """
    work_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    if stable.count() <= max_rows:
        return F.broadcast(stable)
    return stable
