"""Session helpers: a sensible local session and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "larder",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster pass ``master=None`` and let the launcher decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local run (a test) gets a private folder; a
    cluster run must name a shared one, since a machine-local folder is not
    seen by the other executors. Either way the folder is registered as the
    checkpoint folder of the Spark context, so that ``DataFrame.checkpoint`` uses it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not root and not current and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not root:
        root = current.rsplit("/", 1)[0] if current else tempfile.mkdtemp(prefix="larder-ckpt-")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job run (the first writer creates it)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Like ``work_dir``, for data that only this application reads: the folder is
    removed when the application ends."""
    path = work_dir(spark, name)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in a scratch folder and read it back: cuts the
    lineage like a checkpoint, and keeps column pruning for the passes that follow."""
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint
    folder, so several passes over it do not recompute its inputs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
