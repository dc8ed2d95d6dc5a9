"""Shared storage for intermediate and output tables.

Jobs that write (stored tables, stream checkpoints, staged data) place their files
under the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only a local-mode session without that setting gets a fresh folder of its
own, registered as its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """No shared folder is configured on a cluster session."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for unset local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise WorkspaceError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caselens-"))
    return sc.getCheckpointDir()


def lasting_location(spark: SparkSession, name: str, source: str) -> str:
    """The folder for what is built from ``source`` under ``name``: the same in every
    application that has the same ``spark.checkpoint.dir``. (Spark's own checkpoint folder is
    a new one below it each time.)"""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
