"""Session-level helpers: where jobs keep their working files.

Jobs that write tables (ingestion, replicas, compaction) need a shared
folder that every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; it is read from the session.  Only when the
setting is absent (a laptop or a unit test) is a private folder created and
recorded in the session, so later jobs of the same session share it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where a session without a configured shared folder records its private one
# (Spark refuses to change ``spark.checkpoint.dir`` on a running session).
PRIVATE_ROOT_CONF = "quarry.work.dir"
# Folders that this process got from ``new_work_dir``; only what lies in them is ever removed.
_own_folders: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder; only when neither is set is a private folder created, recorded
    in the session (so later jobs share it) and made the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(PRIVATE_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(PRIVATE_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``.

    The shuffle files behind it go as soon as it is written; otherwise they
    stay until Spark's driver collects its garbage, and the disk of a job in
    many steps would hold those of all steps.
    """
    spark = df.sparkSession
    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Free the disk of a table that a job saved in its own work folder and reads no more."""
    if path.rpartition("/")[0] not in _own_folders:
        raise ValueError(f"{path} is not a table in a work folder of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def ship_library() -> None:
    """Serialize this library's functions by value inside Python UDFs.

    Arrow UDFs reference helpers of this package; pickling them by value lets
    Python workers run them without the package being installed next to
    every executor.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package not in getattr(ship_library, "_done", set()):
        cloudpickle.register_pickle_by_value(package)
        ship_library._done = {package}
