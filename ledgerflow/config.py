"""Where jobs keep what they write.

Jobs that write tables, landed pages, exports or checkpoints put them under
one *work root*.  On a cluster that must be shared storage, so the root is
taken from the session:

1. ``spark.ledgerflow.root`` if set;
2. otherwise the session's ``spark.checkpoint.dir``;
3. otherwise, only for a ``local`` master, a fresh temporary folder, which is
   then also registered as the checkpoint dir.  A cluster session without
   either setting is an error, because a machine-local folder would not be
   visible to executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_CONF = "spark.ledgerflow.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "checkpoints and written tables"
        )
    path = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables and files."""
    explicit = _conf(spark, ROOT_CONF)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ledgerflow"


def warehouse_for(spark: SparkSession, source: str) -> str:
    """A stable warehouse folder for tables derived from ``source``.

    Different source folders get different warehouses, so refreshes of one
    feed never replace the tables of another.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/warehouse/{tag}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job (exports, landing, streams)."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
