"""Session-level helpers: size-checked broadcasts, lineage cuts and shared folders.

The caller owns the SparkSession; nothing here changes its configuration except
registering the checkpoint directory that the session already names.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a derived table may have and still be broadcast.  Tables
# that are broadcast (frequent items, rules, per-group thresholds) are bounded
# by the mining thresholds, not by the input size; the check guards the rest.
BROADCAST_MAX_ROWS_CONF = "basketlab.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


# What to call to release the tables held.
_held: ContextVar[list[Callable[[], object]] | None] = ContextVar("_held", default=None)


def hold(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory or on disk until the enclosing :func:`release_after` ends."""
    held = _held.get()
    if held is not None:
        held.append(df.unpersist)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def release_after() -> Iterator[None]:
    """Release every table held or saved within, once results that need them are written."""
    held: list[Callable[[], object]] = []
    token = _held.set(held)
    try:
        yield
    finally:
        _held.reset(token)
        for release in held:
            release()


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, int]:
    """Persist a small derived table and mark it for broadcast if its size allows.

    Returns the (possibly broadcast-hinted) table and its row count.  Above the
    limit the table is returned unhinted, and the planner falls back to a
    shuffled join (with adaptive skew handling).
    """
    limit = broadcast_limit(df.sparkSession) if max_rows is None else max_rows
    df = hold(df)
    n = df.count()
    return (F.broadcast(df) if n <= limit else df), n


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, registered on the context.

    A session that runs in one process (master ``local`` or ``local[n]``) and
    names none gets a fresh scratch folder.  Any other session must name one
    that all its executors can reach.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that every executor can reach.")
        configured = tempfile.mkdtemp(prefix="basketlab-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The written copy survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/basketlab/{name}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Like :func:`cut_lineage`, but later reads can skip columns and the planner
    knows the table's size.  An enclosing :func:`release_after` deletes the table
    when it ends.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path)
    held = _held.get()
    if held is not None:
        store, place = _store(spark, path)
        held.append(lambda: store.delete(place, True))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`saved_table`, but the table is deleted when the block ends."""
    own: list[Callable[[], object]] = []
    token = _held.set(own)
    try:
        table = saved_table(df, name)
    finally:
        _held.reset(token)
    try:
        yield table
    finally:
        for release in own:
            release()


def _store(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    store, place = _store(spark, path)
    return bool(store.exists(place))
