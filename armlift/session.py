"""Session helpers: a configured session and the shared folder for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "armlift",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and shuffle sizes at run time and splits
    skewed join partitions; streaming state lives in RocksDB instead of the
    executors' heap, so per-key survivor state can grow with the logs; the
    session time zone is UTC because every day and timestamp of the logs is
    UTC. ``checkpoint_dir`` is only applied when the
    cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        STATE_STORE: ROCKSDB,
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def state_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session beside ``spark`` that keeps streaming state in RocksDB, in ``partitions`` parts.

    Streams with map state and timers need that store. Every part costs each batch a task, so
    a stream may want fewer than large joins do; a checkpoint keeps the number it began with.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark = spark.newSession()
    spark.conf.set(STATE_STORE, ROCKSDB)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return spark


def expanding_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark``, with its settings, that deals shuffled rows into small parts.

    For jobs that multiply rows after a shuffle and then sort them: a part is measured before
    its rows multiply, and should still be sorted in memory afterwards instead of on disk.
    """
    beside = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) and beside.conf.get(key, None) != value:
            beside.conf.set(key, value)
    beside.conf.set(PART_SIZE, "6m")
    return beside


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Root folder on shared storage for the tables the jobs store.

    It is the checkpoint folder when one is named. A local session may do with
    the catalog's warehouse folder instead; on a cluster that can be a disk only
    the driver sees, so it is not used there.
    """
    folder = checkpoint_folder(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/") + "/armlift"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Stores ``df`` in the checkpoint folder and returns a plan that reads it back.

    Used where several branches of one plan read the same small, derived
    table: they then read the stored copy instead of each re-running the
    scans and shuffles behind it, and a lost executor re-reads the stored
    copy instead of recomputing that lineage. Without a checkpoint folder
    the plan is returned as it is.
    """
    if not checkpoint_folder(df.sparkSession):
        return df
    return df.checkpoint(eager=True)
