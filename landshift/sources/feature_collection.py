"""Reading GeoJSON FeatureCollection files of any size in parallel.

A collection is one JSON value, often on a single line, so a block of the file
cannot be read by itself: a brace may open a feature or stand in a text. Spark
cuts the files after every closing brace. A first pass counts quotes and
braces in each block, which tells where in the JSON every block starts. The
second pass takes the features out; those that run over the end of a block are
put together afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landshift.sources.geojson import FEATURE_SCHEMA, IMAGE_PROPERTIES, TEXT_PROPERTIES, parse_geometry

ESCAPED = re.compile(rb"\\.", re.S)
#: Depth in braces between the features of a collection.
BETWEEN = 1


def bare(piece: bytes, in_text: bool) -> tuple[bytes, bool]:
    """A piece with everything in quotes blanked out, and whether it ends inside quotes."""
    parts = ESCAPED.sub(b"  ", piece).split(b'"') if b"\\" in piece else piece.split(b'"')
    for i in range(not in_text, len(parts), 2):
        parts[i] = b" " * len(parts[i])
    return b" ".join(parts), in_text ^ (len(parts) % 2 == 0)


def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: bytes, whether its quotes are odd in number, and how much deeper it ends, if it starts outside or inside quotes."""
    found: dict[tuple, list] = {}
    for batch in batches:
        for file, size, block, piece in zip(*(c.to_pylist() for c in batch.columns)):
            state = found.setdefault((file, size, block), [0, False, True, 0, 0])
            state[0] += len(piece) + 1
            for start in (0, 1):
                text, state[1 + start] = bare(piece, state[1 + start])
                state[3 + start] += text.count(b"{") - (not state[1 + start])
    columns = zip(*((*k, v[0], v[1], v[3], v[4]) for k, v in found.items())) if found else [()] * 7
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                     ["file", "size", "block", "bytes", "odd", "outside", "inside"])


def block_starts(blocks: list) -> dict[tuple[str, int], tuple[bool, int]]:
    """Whether each block starts inside quotes, and how deep in braces; stops on a file that does not end where it should."""
    starts = {}
    for (file, size), own in groupby(sorted(blocks), lambda b: b[:2]):
        in_text, depth, length = False, 0, 0
        for _, _, block, n, odd, outside, inside in own:
            starts[file, block] = in_text, depth
            depth += inside if in_text else outside
            in_text, length = in_text ^ odd, length + n
        # Text after the last closing brace counts as a piece with a brace of its own, which is not there.
        depth += length > size
        if in_text or depth:
            raise ValueError(f"{file} is cut off or malformed")
    return starts


def take_items(starts: dict[tuple[str, int], tuple[bool, int]]) -> Callable:
    """Second pass, cutting blocks into items: features, and whatever else the collection holds.

    Rows are (file, block, item, feature, body). ``item`` and ``feature``
    count within the block; the rest of an item from an earlier block is
    item -1, and ``feature`` is null for all but features. Commas between
    features are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, item, feature, features, in_text, depth = None, [], -1, None, 0, False, 0
        for batch in batches:
            rows = []

            def close() -> None:
                if held:
                    rows.append((*here, item, feature, b"".join(held).decode()))
                    held.clear()

            for file, _, block, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != here:
                    close()
                    here, item, feature, features = (file, block), -1, None, 0
                    in_text, depth = starts[here]
                text, in_text = bare(piece, in_text)
                piece += b"}"
                if depth <= BETWEEN:
                    at = text.find(b"{")
                    if not depth and at >= 0:
                        at = text.find(b"{", at + 1)  # the first one opens the collection itself
                    before = text[:max(at, 0)].strip()
                    close()
                    if at >= 0 and before[-1:] in (b"[", b","):
                        if before != b",":
                            item, feature = item + 1, None
                            held.append(piece[:at])
                            close()
                        item, feature, features = item + 1, features, features + 1
                        piece = piece[at:]
                    elif depth or text.strip():
                        item, feature = item + 1, None
                    else:
                        piece = b""  # white space after the end
                depth += text.count(b"{") - (not in_text)
                held.append(piece)
            close()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["file", "block", "item", "feature", "body"])

    return run


def read_feature_collections(spark: SparkSession, path: str, work_path: str) -> DataFrame:
    """(file, position, body) of every feature in the FeatureCollection files at ``path``.

    ``position`` counts from 0 within the file and ``body`` is the feature's
    JSON. Items are stored under ``work_path`` on the way. Stops on a file that
    is cut off, or that is no FeatureCollection.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start", F.col("value").cast("binary"))
    blocks = pieces.mapInArrow(count_blocks, "file string, size long, block long, bytes long, odd boolean, outside long, inside long")
    starts = block_starts([tuple(r) for r in blocks.collect()])  # one short row per block
    pieces.mapInArrow(take_items(starts), "file string, block long, item long, feature long, body string").withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(work_path)
    stored = spark.read.parquet(work_path)

    counts = stored.groupBy("file", "block").agg((F.max("item") + 1).alias("items"), (F.coalesce(F.max("feature"), F.lit(-1)) + 1).alias("features"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("file", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("items", "features")])
    items = stored.join(before, ["file", "block"]).select(
        "file", (F.col("item") + F.col("items")).alias("item"), (F.col("feature") + F.col("features")).alias("position"),
        F.struct("block", "place", "body").alias("part"))
    whole = items.groupBy("file", "item").agg(F.max("position").alias("position"), F.array_join(F.transform(
        F.array_sort(F.collect_list("part")), lambda p: p["body"]), "").alias("body"))

    rest = whole.where("position is null").orderBy("file", "item").select("file", "body").collect()
    frames = {file: "".join(r["body"] for r in own) for file, own in groupby(rest, lambda r: r["file"])}
    for file in {file for file, _ in starts}:
        require_collection(file, frames.get(file, ""))
    return whole.where("position is not null").select("file", "position", "body")


def require_collection(file: str, frame: str) -> None:
    """Stop unless what a file holds besides its features is a collection with an empty list of them."""
    try:
        found = json.loads(frame)
        right = found["type"] == "FeatureCollection" and found["features"] == []
    except (ValueError, KeyError, TypeError):
        right = False
    if not right:
        raise ValueError(f"{file} is not a well-formed FeatureCollection")


def collection_areas(features: DataFrame) -> DataFrame:
    """Typed area rows of features, in the layout of the area table; stops on a feature that can't be read.

    Properties that a feature lacks are null, and unknown ones are ignored.
    """
    properties = FEATURE_SCHEMA["properties"].dataType
    schema = T.StructType([f if f.name != "properties" else T.StructField("properties", T.StructType(
        [T.StructField("index", T.LongType()), *properties.fields])) for f in FEATURE_SCHEMA.fields])
    parsed = features.withColumn("_f", F.from_json("body", schema, {"allowNonNumericNumbers": "true", "mode": "FAILFAST"}))
    kind = F.col("_f.geometry.type")
    texts = len(TEXT_PROPERTIES) - 3
    return parsed.select("file", "position", F.col("_f.id").alias("area_id"), F.col("_f.properties.index").alias("index"),
                         kind.alias("geom_type"), parse_geometry(kind, F.col("_f.geometry.coordinates")).alias("geometry"),
                         *[F.col(f"_f.properties.{c}").alias(c) for c in (*TEXT_PROPERTIES[:texts], *IMAGE_PROPERTIES, *TEXT_PROPERTIES[texts:])])
