"""Session settings the jobs rely on, and the shared work folder.

Day boundaries are UTC, so jobs pin the session time zone.  Jobs that
stage data or cut lineage write under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); they never use a machine-local path.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc_job(fn):
    """Run a job of (spark, ...) with the session time zone pinned to UTC,
    so day boundaries do not follow the host."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        use_utc(spark)
        return fn(spark, *args, **kwargs)
    return run


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set.  A local-mode session without one (a
    single machine, as in tests) gets a new temporary folder."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changelake-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run under the shared folder."""
    return f"{shared_dir(spark)}/changelake-{name}-{uuid.uuid4().hex[:12]}"
