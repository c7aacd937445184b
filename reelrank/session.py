"""Session helpers: shipping this package to Python workers, shared folders.

Jobs that write tables or cut lineage need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; this module reads
that setting from the session and only falls back to a fresh local folder
when Spark runs in local mode with no setting at all.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped_to: set[str] = set()


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Make ``reelrank`` importable in Python workers (once per session).

    Pandas UDFs pickle functions by reference to this package, so the
    executors must be able to import it. The package is zipped on the Spark
    driver and shipped with ``addPyFile``, as ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped_to:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="reelrank-pyfiles-")
    archive = os.path.join(out_dir, "reelrank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped_to.add(app)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a fresh local folder is created
    and registered as the checkpoint folder; on a cluster a missing setting
    is an error, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelrank-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run."""
    return f"{shared_root(spark).rstrip('/')}/reelrank/{purpose}-{uuid.uuid4().hex[:12]}"
