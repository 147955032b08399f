"""Session settings and the shared working folder.

Jobs that write (staging, snapshots, stream progress) put their files under the
shared folder the cluster names in ``spark.checkpoint.dir``. A session that has
no such folder (a laptop, a unit test) gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew splitting, Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streams keep their state on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "brandcast",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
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


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a fresh temporary folder. On a
    cluster, executors would not share it, so the setting is required there.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="brandcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_path(spark, "stage", "sales")``."""
    return "/".join([shared_root(spark), "brandcast", *parts])


_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new path under the shared folder for intermediate data."""
    path = shared_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex}")
    if _SCRATCH.get() is not None:
        _SCRATCH.get().append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate data made in this block when it ends. Results
    that are still to be computed from it must be written before."""
    from brandcast.sources import storage

    made: list[str] = []
    outer = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(outer)
        for path in made:
            storage.remove(spark, path)


def written_once(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``df`` written to the shared folder and read back.

    For results that several later steps read: they are computed once, and a
    lost executor does not lose them. The files stay until an enclosing
    ``scratch`` block ends.
    """
    path = scratch_path(df.sparkSession, "stage", name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once to the shared folder, for steps that read it several
    times. The files go when the block ends, so nothing read from them may be
    used later."""
    with scratch(df.sparkSession):
        yield written_once(df, name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs with Python stages on executors call this. The package is zipped in
    memory, written to the shared folder (any Hadoop-compatible URI) and added
    with ``addPyFile``, which ships it to every executor.
    """
    import io
    import os
    import zipfile

    from brandcast.sources import storage

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    archive = shared_path(spark, "pyfiles", f"brandcast-{app}.zip")
    storage.write_bytes(spark, archive, buffer.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
