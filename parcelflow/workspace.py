"""Where jobs write their intermediate and output tables.

Jobs that must materialise data (targets, yearly datasets, checkpoints) write
below the shared folder the cluster names in ``spark.checkpoint.dir``.  Only
in local mode, when that setting is absent, a private folder is created and
used instead.  Every run gets its own fresh sub-folder, so concurrent or
repeated runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_local_roots: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder; a private one only in local mode when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None)
    if not root:
        try:
            root = spark.conf.get(_CONF, None)
        except Exception:
            root = None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    key = id(sc)
    if key not in _local_roots:
        _local_roots[key] = tempfile.mkdtemp(prefix="parcelflow-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_local_roots[key] + "/checkpoints")
    return _local_roots[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
