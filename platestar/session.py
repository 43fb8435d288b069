"""Session helpers: the shared working folder and file-system checks.

Jobs that stage data (checkpoints, landed copies, written warehouses, streaming
progress) keep it under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor and a restarted application see
it.  The folder is read from the session; only a local session without one gets
a fresh private folder, which suits tests and single-machine runs.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting that overrides where jobs write their outputs.
OUTPUT_DIR_CONF = "platestar.output.dir"

# Largest table, in rows, that is ever broadcast to every executor.  Tables are
# counted (or bounded by construction) before they are broadcast; larger ones
# are joined with a shuffle instead.
BROADCAST_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for staged data, taken from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new private folder
    is created and registered as the checkpoint folder.  On a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    folder = tempfile.mkdtemp(prefix="platestar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession, folder: str | None = None) -> None:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(folder or shared_dir(spark))


def output_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Stable output folder of a job over one source root.

    The same job over the same sources maps to the same folder, so a rerun finds
    what an earlier run left (landed copies, streaming progress, warehouse
    versions).  ``platestar.output.dir`` overrides the base folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/platestar"
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/{digest}"


def staging_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for a job's intermediate tables.

    The folder is removed when this Python process ends, as results that are read
    later may still depend on it until then.
    """
    folder = f"{shared_dir(spark)}/platestar/staging/{name}-{uuid.uuid4().hex}"
    atexit.register(_remove_own, spark, folder)
    return folder


def _remove_own(spark: SparkSession, folder: str) -> None:
    with contextlib.suppress(Exception):  # Spark may have ended before
        fs, p = _fs(spark, folder)
        fs.delete(p, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to a staging folder and read it back.

    Cuts the lineage: later steps reread the files instead of repeating the work,
    also after an executor is lost.
    """
    folder = staging_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, content: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small marker file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))
