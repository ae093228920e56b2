"""Where jobs keep the tables they write.

Jobs write under a shared folder that every executor can reach: the
cluster's ``spark.checkpoint.dir`` when set, else the session's warehouse
folder.  Only when neither is configured (a local test session) does the
workspace fall back to a folder under the warehouse default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_APP_FOLDER = "landfall"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, with checkpointing enabled."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_" + _APP_FOLDER
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job inside the shared root.

    Runs never share a folder, so one run's tables outlive the next.  Jobs that
    continue earlier state take their folder as an argument.
    """
    return f"{shared_root(spark)}/{_APP_FOLDER}/{job}/{uuid.uuid4().hex}"
