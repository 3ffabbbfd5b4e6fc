"""Management of the shared directory for checkpoints and scratch output."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quillgraph.sources import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_roots: dict[str, str] = {}
_stash_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_stash_paths: ContextVar[list[str]] = ContextVar("short_lived")
_active_cleanup_writes: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory
    that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="quillgraph-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for files that are deleted when the application exits."""
    root = get_shared_root(spark)
    if root not in _scratch_roots:
        if not spark.sparkContext.master.startswith(
            "local"
        ) and filesystem.qualify_path(spark, root).startswith("file:"):
            log.warning(
                "%s is a local path. Jobs will fail unless all executors mount the same folder there.",
                root,
            )
        _scratch_roots[root] = filesystem.create_temp_subfolder(spark, root)
    return f"{_scratch_roots[root]}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the shared directory.

    This has slightly more setup overhead than ``pin``, but the output is smaller, supports column
    pruning and has accurate size statistics. A checkpoint inherits its plan's size estimate instead.
    Joins multiply these estimates, so a loop that self-joins its state must periodically call
    ``stash`` on it, or the estimates grow to millions of digits.

    Upstream shuffle files are deleted as soon as the table is written.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    _scoped_stash_paths.get([]).append(path)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.option(filesystem.MARK_SUCCESS_KEY, False).parquet(
            path, partitionBy=partition_by
        )
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _stash_folders[materialized_df] = path
    return materialized_df


def reopen_in_session(materialized_df: DataFrame, session: SparkSession) -> DataFrame:
    """Read a table returned by ``stash`` in another session."""
    return session.read.schema(materialized_df.schema).parquet(
        _stash_folders[materialized_df]
    )


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` with ``pin`` or ``stash``, returning it with SQL aggregates observed in the same job."""
    observation = Observation()
    metric_cols = [
        F.expr(expr).alias(f"figure_{i}") for i, expr in enumerate(metric_exprs)
    ]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, list(observation.get.values())


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files of tables returned by ``stash``. The tables must not be read afterwards."""
    for df in materialized_dfs:
        filesystem.remove(df.sparkSession, _stash_folders.pop(df))


@contextmanager
def releasing(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables written by ``stash`` in this scope, including those from concurrent actions.

    Yields a function that exempts the tables a DataFrame reads from cleanup and returns that DataFrame.
    Ownership of the retained tables passes to the enclosing scope, if any.
    """
    paths = []
    parent_paths = _scoped_stash_paths.get([])

    def retain(rows: DataFrame) -> DataFrame:
        basenames = _get_scanned_basenames(rows) if paths else set()
        for path in [path for path in paths if path.rpartition("/")[2] in basenames]:
            paths.remove(path)
            parent_paths.append(path)
        return rows

    token = _scoped_stash_paths.set(paths)
    try:
        yield retain
    finally:
        _scoped_stash_paths.reset(token)
        for path in paths:
            filesystem.remove(spark, path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of a write's shuffle files, which otherwise accumulate until the next GC.

    The setting is reference-counted across concurrent writes. A user-configured value is never overridden.
    """
    with _cleanup_lock:
        owns_setting = (
            spark in _active_cleanup_writes
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _active_cleanup_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _cleanup_lock:
                _active_cleanup_writes[spark] -= 1
                if not _active_cleanup_writes[spark]:
                    del _active_cleanup_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def _get_scanned_basenames(rows: DataFrame) -> set[str]:
    """Return the basename of each path a plan scans. ``inputFiles`` would list every file and miss subqueries."""
    plan = rows._jdf.queryExecution().analyzed()
    basenames = set()
    to_java_list = rows.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for query in [plan, *to_java_list(plan.subqueriesAll())]:
        for leaf in to_java_list(query.collectLeaves()):
            if (
                leaf.nodeName() == "LogicalRelation"
                and leaf.relation().productPrefix() == "HadoopFsRelation"
            ):
                basenames.add(
                    leaf.relation().location().rootPaths().mkString().rpartition("/")[2]
                )
    return basenames
