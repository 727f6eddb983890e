"""Session settings and the shared work folder jobs write to.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
Only when a session has none (a local run or a test) does this module choose a
local one, and it records the choice on the session so every job agrees.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for. Adaptive execution re-plans joins
# and coalesces shuffle partitions at run time and splits skewed join
# partitions; the catalog-side broadcast limit stays at Spark's default.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


# Settings for runs over very large inputs (tens of terabytes and more).
# Adaptive execution coalesces the many initial shuffle partitions down to the
# advisory size, so the initial count only has to suit the largest stage; scan
# splits stay large enough to keep the task count manageable; skewed join
# partitions above the threshold are split.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fareline") -> SparkSession:
    """A session with the settings the jobs expect; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession, large_input: bool = False) -> None:
    """Runtime settings every job relies on (dynamic partition overwrite above all).

    ``large_input`` adds the settings for very large inputs.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if large_input:
        for key, value in LARGE_INPUT_CONF.items():
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, lakes and tables of this session.

    Uses the cluster's ``spark.checkpoint.dir``; sets a fresh local one only
    where the session has none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get("spark.fareline.local.root", None)
    if chosen:
        return chosen
    chosen = tempfile.mkdtemp(prefix="fareline-")
    spark.sparkContext.setCheckpointDir(chosen + "/checkpoints")
    spark.conf.set("spark.fareline.local.root", chosen)
    return chosen


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() writes to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")


def saved(table: DataFrame, label: str) -> DataFrame:
    """``table`` written as Parquet to a new folder and read back, so later steps never recompute it.

    The folder is shared, so a lost executor cannot take the rows with it.
    """
    path = run_folder(table.sparkSession, label)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
