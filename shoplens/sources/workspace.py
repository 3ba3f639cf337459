"""Shared storage for intermediate tables, exports and stream progress.

Jobs that write (exports, the report, checkpoints of ranked tables, stream
state) put their files under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor, so a lost
executor never takes written data with it.  Each run gets its own new
sub-folder - also when the caller names a parent folder - so a job never
overwrites or removes anything it did not make in that run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None on a remote (Spark Connect) session, which has none."""
    try:
        return spark.sparkContext
    except NotImplementedError:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder.

    A remote session's server reads ``spark.checkpoint.dir`` itself.
    """
    sc = _context(spark)
    if sc is None:
        shared_dir(spark)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


# Writers never replace existing data: each run of a job writes into a new
# folder it names itself, and the writers refuse a target that exists.
NEW_ONLY = "errorifexists"


def run_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A new folder for one run of ``job``: under ``parent`` if given, else in the shared folder."""
    base = parent.rstrip("/") if parent else f"{shared_dir(spark)}/shoplens/{job}"
    return f"{base}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's rows and partitioning and cut its lineage.

    Uses a reliable checkpoint in the shared folder, so the stored rows
    survive the loss of any executor.  Needed where later steps depend on a
    sampled range partitioning staying exactly the same between uses.
    Raises an error if no shared folder is set.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
