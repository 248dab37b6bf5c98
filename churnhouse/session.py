"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every churnhouse job relies on. Adaptive execution re-plans joins
# and coalesces partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "churnhouse", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and return a frame reading it.

    The returned frame's lineage starts at the checkpoint files, so plans
    built on it in a loop stay short, and recomputing a lost partition reads
    files instead of replaying earlier work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream progress and checkpoints live below it. When the
    setting is absent on a local session (tests, a laptop) a fresh folder is
    made and set; on a cluster the setting is required, because a folder on
    one machine is invisible to the others.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        # The context adds a folder of its own below the configured one.
        return context_dir.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="churnhouse-")
    spark.sparkContext.setCheckpointDir(path)
    return path
