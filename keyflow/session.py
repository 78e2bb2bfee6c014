"""Session helpers: building a session, locating tables and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "keyflow") -> SparkSession:
    """A session with the settings the jobs expect: UTC time, AQE with skew
    handling, no web UI, and streaming state kept in RocksDB (on local disk,
    snapshotted to the checkpoint) rather than on the JVM heap, since exact
    deduplication of redelivered records keeps every record identity.
    Checkpoint files that Spark wrote for lineage cuts are removed once
    nothing refers to them.  Cluster deployments pass their own master and
    settings."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a data folder, stored as <base>/<name>.parquet."""
    return spark.read.parquet(table_path(base, name))


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    sc = spark.sparkContext
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; only where none is configured
    (local runs, tests) fall back to the given folder."""
    current = configured_checkpoint_dir(spark)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by spark.checkpoint.dir.

    Jobs that cut lineage or keep side tables write below it, so that a lost
    executor never takes the only copy with it.  A session that names none
    uses ``_checkpoints`` below its warehouse folder, which a cluster keeps
    on shared storage as well."""
    conf = configured_checkpoint_dir(spark)
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared work folder; later
    reads start from the written copy, whatever happens to executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder for one job's side output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any storage that Spark reaches; none if it doesn't exist."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
