"""Where jobs keep the tables they write.

Jobs write intermediate and output tables under the shared folder named by the
session's ``spark.checkpoint.dir`` so that every executor can read them and a
lost executor never loses state.  A local session without that setting (a
unit test or a laptop) gets a fresh private folder, set once on the session; a
cluster session without it is refused, because a folder on one machine is not
visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Private folders made for local sessions that have no checkpoint folder, one per application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only for a local session without it.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so a
    folder chosen here is registered with ``SparkContext.setCheckpointDir``
    and remembered for the application.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir() or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder every executor can reach (for example on HDFS or S3)"
            )
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="loomkit-checkpoints-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, below the checkpoint root, for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "loomkit", job, uuid.uuid4().hex)


def join_path(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``hdfs://`` or ``s3a://`` intact."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out
