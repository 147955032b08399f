"""Logs appended by micro-batches, and stream sources.

Micro-batch ``N`` writes only what its own input gives, reduced to one row per
key, as folder ``batch=N`` of a log. Spark's writer marks a complete folder with
``_SUCCESS``, so readers never see half a batch, and a micro-batch repeated
after a restart rewrites its own folder: nothing is lost or applied twice.

From time to time a log is folded: everything up to batch ``N`` is merged the
way readers merge it and written as ``base=N``. Readers open the newest complete
base and the batches after it, so what they open does not grow with the number
of batches. A fold that fails leaves the older base in use.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brandcast.session import shared_path
from brandcast.sources import storage, tables

SUCCESS = "_SUCCESS"
#: Input files that one micro-batch takes in, at most.
FILES_PER_BATCH = 64
#: Batches after the base at which a log is folded.
BATCHES_TO_FOLD = 16

#: Merges the rows of a log, as its readers do.
Merge = Callable[[DataFrame], DataFrame]


def all_rows(log: DataFrame) -> DataFrame:
    """The merge of a log in which every row counts."""
    return log


def folder_tag(folder: str) -> str:
    """A short name that stands for one input folder."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stream_root(spark: SparkSession, job: str, folder: str) -> str:
    """Stable home of a job's progress and tables for one input folder."""
    return shared_path(spark, "streams", "v4", job, folder_tag(folder))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def _complete(spark: SparkSession, root: str, name: str) -> bool:
    return storage.exists(spark, f"{root}/{name}/{SUCCESS}")


def parts(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, list[str]]:
    """The batch up to which the newest base reaches (-1 without one), and the
    folders that make up the log: this base and the complete batches after it.

    With ``before``, the log as it was before that batch.
    """
    numbered = [(name.partition("=")[0], int(name.partition("=")[2]), name)
                for name in storage.list_children(spark, root) if name.startswith(("batch=", "base="))]
    if before is not None:
        numbered = [part for part in numbered if part[1] < before]
    bases = sorted((n, name) for kind, n, name in numbered if kind == "base")
    reached, base = next(((n, name) for n, name in reversed(bases) if _complete(spark, root, name)), (-1, None))
    later = [name for kind, n, name in sorted(numbered)
             if kind == "batch" and n > reached and _complete(spark, root, name)]
    return reached, [f"{root}/{name}" for name in ([base] if base else []) + later]


def write_batch_log(df: DataFrame, root: str, batch_id: int) -> None:
    """One folder per micro-batch of an append-only log; replays overwrite it."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_log(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of a log (of the batches older than ``before``), merged up to its base."""
    _, paths = parts(spark, root, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def next_batch(spark: SparkSession, root: str) -> int:
    """The number after all complete parts of a log."""
    _, paths = parts(spark, root)
    return int(paths[-1].rpartition("=")[2]) + 1 if paths else 0


def write_base(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace what a log holds up to and with ``batch_id`` by the rows of ``df``."""
    df.write.mode("overwrite").parquet(f"{root}/base={batch_id:012d}")


def fold_log(spark: SparkSession, root: str, schema: str, merge: Merge, before: int) -> bool:
    """Write a new base of all batches older than ``before``; whether it was due.

    Nothing happens with fewer than ``BATCHES_TO_FOLD`` complete ones after the
    last base. Batches older than ``before`` must not change any more. A micro-batch
    folds what lies before it: a repeated one finds the base already there.
    """
    reached, paths = parts(spark, root, before)
    later = [path for path in paths if "/batch=" in path]
    if len(later) < BATCHES_TO_FOLD:
        return False
    write_base(merge(spark.read.schema(schema).parquet(*paths)), root, int(later[-1].rpartition("=")[2]))
    return True


def table_stream(spark: SparkSession, folder: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """An input table of ``folder`` read as a stream of its files.

    The table is either one file ``<name>.parquet`` or a folder of that name
    whose part files keep arriving.
    """
    path = tables.table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, then stop (resumes from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
