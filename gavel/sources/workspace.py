"""Where jobs keep the tables they write: the cluster's shared checkpoint folder.

Jobs that write (staging tables, snapshot histories, stream sinks and their
checkpoints) put their files under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. Each run takes
a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no checkpoint folder to write into."""


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint dir.

    Only a ``local`` master, whose executors share the driver's file system,
    may run without one: it then gets a fresh temporary folder, set as the
    context's checkpoint dir for the rest of the application. Any other master
    must name a shared folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="gavel-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared folder for one run."""
    return f"{shared_folder(spark)}/gavel-runs/{label}-{uuid.uuid4().hex}"
