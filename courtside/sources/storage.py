"""Where jobs keep what they write: outputs, published tables and checkpoints.

On a cluster this must be shared storage. The session names it: the
checkpoint folder (``spark.checkpoint.dir``) is used when set, otherwise the
session's warehouse folder. Jobs write below ``<root>/courtside/<job>/<source>``
where ``<source>`` is a short digest of the input folder, so runs over
different inputs never mix and a rerun over the same input finds its own
earlier output (which the streaming jobs need to resume).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for job output, read from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return str(root or _warehouse(spark)).rstrip("/")


def _warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, if the executors can see it."""
    folder = spark.conf.get("spark.sql.warehouse.dir")
    alone = spark.sparkContext.master.startswith("local")
    if not alone and _file_system(spark, folder)[0].getScheme() == "file":
        raise ValueError(f"set spark.checkpoint.dir to a shared folder: executors don't see the driver's {folder}")
    return folder


def source_key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` run over input folder ``source``."""
    return f"{output_root(spark)}/courtside/{job}/{source_key(source)}"


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it doesn't exist."""
    files, at = _file_system(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(at)) if files.exists(at) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files at or below ``path``."""
    files, at = _file_system(spark, path)
    return files.getContentSummary(at).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    files, at = _file_system(spark, path)
    stream = files.open(at)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file, which appears with its whole content or not at all.
    False, and nothing changes, if it exists."""
    files, at = _file_system(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(at.getParent(), f".{at.getName()}.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    # This way of renaming never replaces a file.
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(at.toUri(), spark._jsc.hadoopConfiguration())
    no_options = spark._sc._gateway.new_array(getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(at), no_options)
    except Exception:
        if files.exists(at):
            return False
        raise
    return True


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a folder the session names.

    Only when the session has no checkpoint folder at all is one set, below
    the session's warehouse folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
