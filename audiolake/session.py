"""Spark session settings and lineage checkpoints shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock (all stored times are zone-less
# UTC), adaptive execution for runtime join choice, partition coalescing and
# splitting of skewed join partitions, Arrow batches bounded in bytes as well
# as rows (a batch of long clips must fit a Python worker), and removal of
# checkpoint files once nothing references them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Whether Spark removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "audiolake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the context's checkpoint directory or, failing that, the
    ``spark.checkpoint.dir`` setting. A job that needs one fails when neither
    is set, rather than writing to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder that every "
                "executor can reach")
        # A single-machine session has no shared storage to point at; its own
        # scratch folder is reachable by every task.
        configured = tempfile.mkdtemp(prefix="audiolake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the checkpoint folder for one run's intermediate output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where later stages read a result more than once or where values must
    not change when a lost executor forces a stage to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table under the checkpoint folder and read it from there.

    Unlike after a checkpoint, the shuffle files of the write are removed as
    soon as it is done. Use it for steps that shuffle much.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def broadcast_small(df: DataFrame, limit: int = 500_000) -> DataFrame:
    """``df``, written once, with a hint to send it to every task if it has up to ``limit`` rows.

    For narrow tables that meet one with payload columns: below the limit the
    payload stays where it is, above it Spark chooses the join.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= limit else df


def write_whole(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet so that ``path`` appears with all of its files or not at all.

    What a stopped write leaves behind lies in a folder that readers skip.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    hidden = f"{folder}/_writing-{uuid.uuid4().hex}"  # a name with "=" would count as a partition
    df.write.parquet(hidden)
    spark = df.sparkSession
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (hidden, path))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"{path} exists already or can't be created")


def latest_version(spark: SparkSession, root: str) -> int:
    """The highest n among the folders ``version=n`` under ``root``, 0 without any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getName().split("=")[1]) for f in found), default=0)
