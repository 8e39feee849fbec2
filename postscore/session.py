"""Session settings and the shared working folder.

Jobs that write (stream checkpoints, topics, stored models, lineage cuts) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster; only a local session with no
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNS = "postscore-runs"


def build_session(master: str | None = None, app_name: str = "postscore", **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE re-plans shuffles at run time (coalescing small partitions and splitting
    skewed ones); UTC makes any incidental rendering of times match the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for the jobs' files, the same in every application that names it.

    Read from ``spark.checkpoint.dir``, or else the folder given to
    ``setCheckpointDir``.  A local session without either gets a fresh temporary
    folder, which also becomes its checkpoint folder; a cluster session without one
    is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # Spark keeps each application's checkpoints in a folder of its own below the given one.
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="postscore-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A folder name of its own under the shared root for one run of one job."""
    return f"{work_root(spark)}/{_RUNS}/{label}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root, reused across runs (e.g. a model store)."""
    return "/".join([work_root(spark), *parts])
