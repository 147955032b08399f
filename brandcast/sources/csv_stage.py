"""Headed CSV staging that round-trips exactly.

Writer and reader agree on RFC 4180 quoting (quotes doubled, backslashes
literal), keep leading and trailing spaces, and allow quoted newlines. Spark
writes an empty string as ``""`` and NULL as nothing; on reading it would
turn both into NULL. The reader therefore maps ``""`` to a marker text and
back to the empty string. The marker is chosen so that no value of the
written data equals it (checked while writing), and is recorded beside the
files.

Reading applies the declared schema, fails on any unparseable record and
rejects a header whose names are in another order.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from brandcast.sources import storage

MARKER_FILE = "_EMPTY_TEXT"

WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "dateFormat": "yyyy-MM-dd"}

READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                "mode": "FAILFAST", "enforceSchema": "false",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "dateFormat": "yyyy-MM-dd"}


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _clash(df: DataFrame, marker: str):
    """True for rows holding ``marker`` as a string value."""
    clash = F.lit(False)
    for c in _string_columns(df):
        clash = clash | F.coalesce(F.col(c) == marker, F.lit(False))
    return clash


def write_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` as headed CSV at ``target``, replacing what was there.

    Values equal to the marker are counted while the data is written, so the
    normal case is a single pass; a clash (never seen in practice) rewrites
    with the next marker.
    """
    spark = df.sparkSession
    for attempt in count():
        marker = f"\u0001empty{attempt}\u0001"
        seen = Observation(f"marker_clash_{attempt}")
        (df.observe(seen, F.count_if(_clash(df, marker)).alias("clashes"))
         .write.mode("overwrite").options(**WRITE_OPTIONS).csv(target))
        if not seen.get["clashes"]:
            storage.write_text(spark, f"{target.rstrip('/')}/{MARKER_FILE}", marker)
            return


def read_csv(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a staged CSV with ``schema``; empty strings and NULLs come back apart."""
    marker = storage.read_text(spark, f"{target.rstrip('/')}/{MARKER_FILE}")
    options = dict(READ_OPTIONS)
    if marker is not None:
        options["emptyValue"] = marker
    df = spark.read.schema(schema).options(**options).csv(target)
    if marker is None:
        return df
    return df.select(*[
        F.when(F.col(f.name) == marker, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def round_trip(df: DataFrame, target: str) -> DataFrame:
    """Stage ``df`` at ``target`` and read it back with its own schema."""
    write_csv(df, target)
    return read_csv(df.sparkSession, target, df.schema)
