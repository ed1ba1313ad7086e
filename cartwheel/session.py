"""Spark session construction and the shared folder used for lineage cuts and streams."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # shuffle partitions are coalesced (and skewed ones split) towards this size at run time
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "cartwheel",
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and skew-join handling switched on.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so that one shuffle partition stays in the low hundreds of MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, written intermediate tables and ``checkpoint()`` lineage cuts all
    live below it, so that a lost executor never takes state with it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    # single-machine session without a configured folder: a private scratch folder
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
    return sc.getCheckpointDir().rstrip("/")


# Version of the stored layouts (checkpointed stream state, written tables). Raise it when a
# job's state or output layout changes, so that reruns start a fresh folder instead of
# resuming a checkpoint written by an incompatible definition.
LAYOUT_VERSION = "2"


def _file_version(spark: SparkSession, path: str, every_file: bool = False) -> str:
    """The path, with size and time of change if it is a single file, or of ``every_file`` in a folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return path
    status = fs.getFileStatus(target)
    if not status.isDirectory():
        return f"{path}:{status.getLen()}:{status.getModificationTime()}"
    found, files = [], fs.listFiles(target, True) if every_file else None
    while files and files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return "\n".join([path, *sorted(found)])


def stored_table(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept at ``path`` below a job's folder; made and written there if no finished write left one.

    Every write has a folder of its own, so an interrupted one is neither read nor in the way.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in sorted(fs.listStatus(folder), key=lambda s: s.getPath().getName()) if fs.exists(folder) else []:
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return spark.read.parquet(status.getPath().toString())
    target = f"{path}/{uuid.uuid4().hex}"
    make().write.parquet(target)
    return spark.read.parquet(target)


def result_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one written result, so that results handed out earlier stay readable."""
    return f"{job_dir(spark, job, *inputs)}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, *inputs: str, every_file: bool = False) -> str:
    """A stable folder for one job over given inputs, below the shared folder.

    Rerunning the job over the same inputs lands in the same folder, which is what lets
    streams resume from their checkpoints instead of starting over. An input that is one file
    counts as another input once the file is replaced; one that is a folder may gain files,
    unless ``every_file`` in it counts, as a stored result of all its rows needs.
    """
    versions = [_file_version(spark, path, every_file) for path in inputs]
    digest = hashlib.sha1("\n".join([LAYOUT_VERSION, *versions]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cartwheel/{job}/{digest}"
