"""Range sharding by exact byte counts (histogram sort).

Documents are ordered by a key whose upper bits hash the text and whose lower
bits hash the id, so equal texts stand together and a group of copies can
still be cut where it is larger than a shard. The boundaries between shards
come from rounds of counting: each round counts the exact bytes of all rows
between evenly spaced candidate boundaries, and the interval that holds a
boundary is refined in the next, until every boundary is close enough. Only
then do the documents move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landshift.llm.components import settle
from landshift.llm.frames import unused

KEY_BITS, TEXT_BITS, ROUND_BITS = 60, 36, 10


def order_key(id_column: str, text_column: str) -> Column:
    """60-bit order of documents: 36 bits of text hash, then 24 bits of id hash."""
    text, row = F.xxhash64(F.lit("text"), text_column), F.xxhash64(F.lit("row"), id_column)
    return F.shiftrightunsigned(text, 64 - TEXT_BITS) * (1 << (KEY_BITS - TEXT_BITS)) + F.shiftrightunsigned(
        row, 64 - KEY_BITS + TEXT_BITS)


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, for a table of (key, bytes).

    A boundary is settled when the bytes below it are within ``tolerance`` of
    a shard of their target, or when no key is left to split its interval.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)} if total else {}
    found = {i: 0 for i in range(1, shards)}
    intervals = {i: (0, 0) for i in targets}  # first key of the interval that holds the boundary, bytes below it
    shift = KEY_BITS
    while intervals:
        width, shift = shift, max(0, shift - ROUND_BITS)
        starts = sorted({start for start, _ in intervals.values()})
        inside = F.shiftright("key", width).isin([start >> width for start in starts])
        cells = sizes.where(inside).groupBy((F.shiftright("key", shift)).alias("cell")).agg(
            F.sum("bytes").alias("bytes")).orderBy("cell").collect()  # at most shards x 2^ROUND_BITS rows
        for i, (start, below) in list(intervals.items()):
            for cell, size in cells:
                first = cell << shift
                if first >> width != start >> width:
                    continue
                if below + size >= targets[i]:
                    break
                below += size
            nearer, bytes_there = min(((first, below), (first + (1 << shift), below + size)),
                                      key=lambda x: abs(x[1] - targets[i]))
            if abs(bytes_there - targets[i]) <= tolerance * total / shards or not shift:
                found[i] = nearer
                del intervals[i]
            else:
                intervals[i] = (first, below)
    return [found[i] for i in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, slot_rows: int = 10_000,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    A document counts its UTF-8 bytes and one more, a null text one. Shards
    differ from an equal share by at most ``tolerance`` of it, or by half the
    document at a boundary where that is more. Equal texts share a shard
    unless a boundary has to pass through them; rows equal in id and text are
    never parted. Returns all input columns, ``shard`` (from 0) and ``slot``,
    the row's number in its shard without gaps; columns of these names are
    replaced. An empty table gives no rows.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"shard", "slot"}])
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    key, group = order_key(id_column, text_column), F.xxhash64(F.lit("slot"), id_column)
    sizes = settle(docs.select(key.alias("key"), size.alias("bytes"), group.alias("group")))
    boundaries = find_boundaries(sizes, shards, tolerance)
    shard = lambda k: sum((F.when(k >= b, 1).otherwise(0) for b in boundaries), F.lit(0)).cast("int")

    # Rows are numbered in groups of bounded size; a group starts where those before it in its shard end.
    groups = max(1, sizes.count() // (shards * slot_rows))
    counts = sizes.groupBy(shard(F.col("key")).alias("shard"), F.pmod("group", F.lit(groups)).alias("group")).agg(
        F.count(F.lit(1)).alias("rows"))
    group_column, before = unused(docs, "slot_group"), unused(docs, "slot_before")
    starts = counts.select("shard", F.col("group").alias(group_column), F.coalesce(F.sum("rows").over(
        Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(before))
    numbered = docs.withColumns({"shard": shard(key), group_column: F.pmod(group, F.lit(groups))}).withColumn(
        "slot", F.row_number().over(Window.partitionBy("shard", group_column).orderBy(id_column)) - 1)
    return numbered.join(starts, ["shard", group_column]).select(
        *[F.col(f"`{c}`") for c in docs.columns], "shard", (F.col("slot") + F.col(before)).cast("long").alias("slot"))
