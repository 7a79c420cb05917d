"""Session helpers: where jobs keep the files they write, and a tuned session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder that the session names as its checkpoint directory.

    Jobs that must write intermediate or output files (zones, quarantines, stream state)
    place them under this folder, so every executor sees them and lineage can be cut
    without relying on a machine-local disk. A cluster session must name the folder; only
    a local-mode session without one gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or SparkContext.setCheckpointDir"
            )
        # A single-machine session has one disk; give it a fresh folder for this session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curated-lake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the named job under the shared root."""
    return f"{shared_root(spark)}/curated_lake/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "curated_lake", master: str | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    Shuffle partitions stay at Spark's default unless the caller sets them; adaptive
    execution coalesces small partitions and splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
