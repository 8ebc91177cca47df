"""Session-level settings: where jobs write, and the settings they are tuned for.

Jobs never pick a machine-local folder. Output and checkpoints go under the shared folder
the cluster names in ``spark.checkpoint.dir`` (or ``spark.mobility_lake.output_dir`` when a
deployment wants lake output elsewhere). Each raw zone gets its own subfolder, keyed by a
hash of its path, so lakes built from different inputs never overwrite each other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.mobility_lake.output_dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for. Adaptive execution re-plans joins at run time from
# measured sizes (a small side becomes a broadcast only when it is measured under the
# threshold), splits skewed join partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """A session builder with ``RECOMMENDED_CONF`` applied."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint directory,
    else from a ``checkpoints`` folder under ``spark.mobility_lake.output_dir``; raises when
    none is configured.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        out = spark.conf.get(OUTPUT_DIR_KEY, None)
        root = out.rstrip("/") + "/checkpoints" if out else None
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_KEY}) to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point the context at the configured folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession, raw_dir: str) -> str:
    """Folder for everything jobs write for the raw zone ``raw_dir``."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or checkpoint_root(spark) + "/mobility_lake"
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/zone-{tag}"


def lake_dir(spark: SparkSession, raw_dir: str) -> str:
    """Curated lake folder (the six star-schema tables) for ``raw_dir``."""
    return output_root(spark, raw_dir) + "/lake"


def work_dir(spark: SparkSession, raw_dir: str, job: str) -> str:
    """Folder a job writes its own outputs (exports, quarantine, state) to."""
    return f"{output_root(spark, raw_dir)}/{job}"
