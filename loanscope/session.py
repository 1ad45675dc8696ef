"""Spark session setup and job utilities: shared work directory, package distribution and concurrent actions."""

from __future__ import annotations

import atexit
import io
import os
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark import RDD, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanscope.sources.files import Location, ScratchFolder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training runs many short Python tasks whose histograms are a few megabytes each.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.task.maxDirectResultSize": "16m",
}

_setup_lock = threading.RLock()
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("loanscope").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_work_dir(spark: SparkSession) -> Location:
    """The folder that all executors share for checkpoints and working tables, from ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if not (configured_dir or current_dir or _is_local(sc)):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        work_dir = Location(spark, configured_dir or current_dir or _create_temp_dir())
        if not (current_dir and current_dir.startswith(work_dir.uri)):
            sc.setCheckpointDir(work_dir.path)
    return work_dir


def new_work_subdir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the work directory."""
    return get_work_dir(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the work directory so the result survives executor loss."""
    get_work_dir(rows.sparkSession)
    return rows.checkpoint()


def release_rdd(rdd: RDD) -> None:
    """Unpersist an RDD that is no longer needed and delete its checkpoint files."""
    rdd.unpersist()
    if checkpoint_path := rdd.getCheckpointFile():
        ScratchFolder(SparkSession.active(), checkpoint_path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in argument order."""
    if len(actions) == 1:
        return [actions[0]()]
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [
            future.result()
            for future in [
                pool.submit(inherit_properties(action)) for action in actions
            ]
        ]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_library:
            return
        if _is_local(sc):
            python_paths = str(Path(__file__).resolve().parents[1]), sc.environment.get(
                "PYTHONPATH"
            )
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        else:
            sc.addPyFile(write_library(spark).uri)
        _contexts_with_library.add(sc)


def write_library(spark: SparkSession) -> Location:
    """Write this package to the work directory as a zip archive."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("loanscope"), "loanscope"
        ):
            archive.writestr(name, source)
    location = get_work_dir(spark) / f"loanscope-{uuid.uuid4().hex[:12]}.zip"
    location.write_bytes(buffer.getvalue())
    return location


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="loanscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _is_local(sc: SparkContext) -> bool:
    return sc.master.startswith("local")


def _iter_module_sources(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
