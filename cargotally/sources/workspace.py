"""Shared scratch folders for jobs that write.

Jobs that materialise intermediate tables or build stores write under the folder the
session names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  Each
call gets a new, uniquely named sub-folder that outlives the lazy DataFrames reading
from it.  Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a temporary one only on a local
    master where none is configured (tests, laptops)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="cargotally-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/cargotally/{label}-{uuid.uuid4().hex}"
