"""Session helpers: the shared work folder and lineage cuts.

Long or iterative plans cut their lineage by checkpointing into the folder
the cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a checkpoint survives the loss of any executor.  Only when the
setting is missing in local mode (a laptop or a unit test) do we create a folder
of our own; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import math
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if it was unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="shopsight-work-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


# Version of the on-disk layout of job outputs, ledgers and stream state.
OUTPUT_LAYOUT = "v5"


def output_dir(spark: SparkSession, output_root: str | None, name: str, data_dir: str | None = None) -> str:
    """Location of a job's written table: under ``output_root`` if given,
    else under the shared work folder, in a folder of its own per input
    ``data_dir`` so that ledgers and stream checkpoints of one input never
    apply to another."""
    if output_root:
        root = output_root.rstrip("/")
    else:
        scope = hashlib.sha1((data_dir or "").rstrip("/").encode()).hexdigest()[:16]
        root = f"{work_dir(spark)}/shopsight-tables/{OUTPUT_LAYOUT}/{scope}"
    return f"{root}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it
    back.  Unlike a checkpoint, the result carries its true size, so plans
    built on it choose their joins well however many rounds came before."""
    path = f"{work_dir(df.sparkSession)}/frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a task in a step that keeps them in memory to sort or group them.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks a step over the rows of ``df`` needs, so that each one's
    memory stays the same however many rows there are."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))


def read_if_there(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.
    Any other fault is raised: a table that can't be read is not an empty one."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write ``df`` to a folder of its own under ``path``, make it the table's
    current version and return the written rows.  Earlier versions stay as
    they are, so frames that read them remain valid.  By default the version
    is the time of writing."""
    spark = df.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{run}")
    entry = spark.range(1).select(F.lit(time.time_ns() if version is None else version).cast("long").alias("version"), F.lit(run).alias("run"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.schema(df.schema).parquet(f"{path}/{run}")


def current_version(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The newest version written by ``publish`` (of those ``below`` a
    number, if given), or None."""
    versions = read_if_there(spark, f"{path}/versions")
    if versions is None:
        return None
    if below is not None:
        versions = versions.where(F.col("version") < below)
    newest = versions.agg(F.max(F.struct("version", "run")).alias("v")).first()["v"]
    return spark.read.parquet(f"{path}/{newest['run']}") if newest else None


def new_run(root: str) -> str:
    """A folder name for one run's tables under ``root``."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"


def commit_run(spark: SparkSession, run: str, tables: list[str]) -> None:
    """Make the written ``run`` the current one of its root, with one entry: readers
    see the tables of one run or another, never a mix."""
    root, _, name = run.rpartition("/")
    entry = spark.range(1).select(F.lit(time.time_ns()).alias("version"), F.lit(name).alias("run"), F.lit(sorted(tables)).alias("tables"))
    entry.coalesce(1).write.mode("append").parquet(f"{root}/versions")


def current_run(spark: SparkSession, root: str) -> tuple[str, list[str]] | None:
    """The folder and the table names of the newest committed run, or None."""
    versions = read_if_there(spark, f"{root.rstrip('/')}/versions")
    newest = versions.orderBy(F.col("version").desc(), "run").first() if versions is not None else None
    return (f"{root.rstrip('/')}/{newest['run']}", newest["tables"]) if newest else None


def write_table(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of the ``run`` and return the written rows."""
    df.write.parquet(f"{run}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{run}/{name}")


def publish_together(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write several tables and then switch all of them at once.  A run that stops
    before that changes nothing, and earlier runs stay readable.  Returns the
    written tables."""
    spark = next(iter(tables.values())).sparkSession
    run = new_run(root)
    written = {name: write_table(df, run, name) for name, df in tables.items()}
    commit_run(spark, run, list(tables))
    return written


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest committed run (none yet: empty)."""
    found = current_run(spark, root)
    return {name: spark.read.parquet(f"{found[0]}/{name}") for name in found[1]} if found else {}


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def exclusive(path: str) -> Iterator[None]:
    """Serialise jobs of this process that maintain the same output (a
    stream checkpoint or a load ledger), so that two threads never advance
    it at the same time."""
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(path, threading.Lock())
    with lock:
        yield
