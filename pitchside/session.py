"""Spark session settings and the shared folder that jobs write into.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
snapshots and streaming state live under the folder named by
``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh folder of its own (as tests and local runs do).
"""

from __future__ import annotations

import os
import tempfile
from zlib import crc32

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pitchside", extra: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, UTC, no web UI.

    ``extra`` adds or overrides settings (for example the warehouse folder).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("PITCHSIDE_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local-mode session without one gets a fresh folder; a
    cluster session without one is an error, since a local folder would not
    be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchside-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str, data_dir: str = "") -> str:
    """The folder of one named output, the same for every session with this ``spark.checkpoint.dir``.

    Outputs that are made from an input folder lie apart for each ``data_dir``.
    Set ``pitchside.workspace`` to keep other runs apart as well.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    workspace = spark.conf.get("pitchside.workspace", "default")
    source = data_dir.rstrip("/")
    apart = f"/{os.path.basename(source)}-{crc32(source.encode()):08x}" if source else ""
    return f"{shared.rstrip('/')}/pitchside/{workspace}{apart}/{name}"
