"""Keyed tables in buckets, where a small change rewrites only the buckets it falls into.

A published list names the current folder of every bucket. A change writes
new folders for its own buckets first and then publishes a new list, so
readers see the table before or after it, never half of it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landshift.sources.tables_io import current_version, publish, read_current

BUCKET = "_bucket"
LIST = "bucket int, folder string, key string, columns string"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)


def _write(rows: DataFrame, root: str, key: str, buckets: int) -> dict[int, str]:
    """Write rows to a new folder per bucket, one file each; returns the folders of the buckets that have rows."""
    folder = os.path.join(root, f"data-{uuid.uuid4().hex}")
    rows.select("*", _bucket(key, buckets)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
    files = rows.sparkSession.read.schema(rows.schema).parquet(folder).inputFiles()
    return {int(re.search(rf"/{BUCKET}=(\d+)/", f)[1]): f.rsplit("/", 1)[0] for f in files if f"/{BUCKET}=" in f}


def _list(spark: SparkSession, root: str) -> tuple[dict[int, str | None], str, StructType]:
    rows = read_current(spark, root).collect()  # one short row per bucket
    return {r["bucket"]: r["folder"] for r in rows}, rows[0]["key"], StructType.fromJson(json.loads(rows[0]["columns"]))


def exists(spark: SparkSession, root: str) -> bool:
    """True once a table was created at ``root``."""
    return current_version(spark, root) is not None


def create(rows: DataFrame, root: str, key: str, buckets: int = 64) -> DataFrame:
    """Store ``rows`` as a new table under ``root`` and return it. ``key`` is never changed later."""
    folders = _write(rows, root, key, buckets)
    listed = [(b, folders.get(b), key, rows.schema.json()) for b in range(buckets)]
    publish(rows.sparkSession.createDataFrame(listed, LIST).coalesce(1), root)
    return read(rows.sparkSession, root)


def read(spark: SparkSession, root: str, only: set[int] | None = None) -> DataFrame:
    """The current table, or the rows of some of its buckets."""
    folders, _, schema = _list(spark, root)
    paths = [f for b, f in folders.items() if f and (only is None or b in only)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def change(keys: DataFrame, root: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rewrite the buckets that hold any of ``keys`` and return the table.

    ``merge`` gets all present rows of these buckets and returns what takes
    their place. Without keys nothing is written.
    """
    spark = keys.sparkSession
    folders, key, schema = _list(spark, root)
    touched = {r[0] for r in keys.select(_bucket(key, len(folders))).distinct().collect()}
    if touched:
        written = _write(merge(read(spark, root, touched)).select(schema.names), root, key, len(folders))
        listed = [(b, written.get(b) if b in touched else f, key, schema.json()) for b, f in folders.items()]
        publish(spark.createDataFrame(listed, LIST).coalesce(1), root)
    return read(spark, root)
