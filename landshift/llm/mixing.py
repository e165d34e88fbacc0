"""Mixing sources so that every stretch of the output has the target weights.

Each source is cut into blocks of about equal text volume. Block k of a source
that should get the share w of the output may start no earlier than slot
floor(k / w) and must be placed before slot ceil((k + 1) / w). Taking the
released block with the earliest deadline for every slot (Pfair scheduling)
keeps each source within one block of its exact share at every point.

When a source runs dry, the others go on with their weights scaled up: time
then passes faster for them, and none loses its place.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landshift.llm.components import settle
from landshift.llm.frames import unused

#: Up to so many blocks, the schedule goes to every worker; a longer one is joined by shuffling.
BROADCAST_BLOCKS = 1 << 20


def schedule(blocks: list[int], weights: list[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source, block number and the source's share at that point, for every slot of the output.

    Sources of weight zero come when the others are used up.
    """
    total = sum(weights[i] for i, n in enumerate(blocks) if n) or 1.0
    pace = [max(w / total, 1e-12) for w in weights]
    waiting = [(0.0, i, 0) for i, n in enumerate(blocks) if n]  # release, source, block
    ready: list[tuple[float, int, int]] = []  # deadline, source, block
    active, time = sum(pace[i] for _, i, _ in waiting), 0.0
    slots = sum(blocks)
    sources, numbers, shares = np.zeros(slots, np.int32), np.zeros(slots, np.int64), np.zeros(slots)
    for slot in range(slots):
        time += 1 / active
        while waiting and (waiting[0][0] < time - 1e-9 or not ready):
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, ((block + 1) / pace[source], source, block))
        _, source, block = heapq.heappop(ready)
        sources[slot], numbers[slot], shares[slot] = source, block, pace[source] / active
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) / pace[source], source, block + 1))
        else:
            active = max(active - pace[source], 1e-12)
    return sources, numbers, shares


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, volume_power: float = 0.5,
                block_bytes: int = 1 << 16, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Give every document its place in a mixture of the sources.

    ``weights`` are the target shares of text volume, in any unit. When it is
    not given, a source's weight is its volume to the power ``volume_power``,
    which favours small sources; a source missing from it counts 1. Documents
    are taken in hashed order within their source; the blocks are
    scheduled on the driver, which holds a few numbers for each.

    Returns all input columns and ``mix_slot`` (the block's slot in the
    output), ``mix_offset`` (where the document starts in its block, in
    bytes), ``mix_block`` (the block's number within the source) and
    ``mix_share`` (the source's target share among the sources left there). Sorting by slot
    and offset gives the mixture. No row is dropped or repeated: when a source
    is used up the others go on. Null sources form a source of their own, a
    text takes its UTF-8 bytes and one more (null: one), and input columns of
    the four names are replaced.
    """
    spark = docs.sparkSession
    own = {"mix_slot", "mix_offset", "mix_block", "mix_share"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in own])
    name, missing, order, bucket, size, position = (unused(docs, f"mix_{x}") for x in (
        "name", "missing", "order", "bucket", "size", "position"))
    # Hash ranges of some ten thousand documents, so that no task holds a whole source.
    ranges = max(1, docs.count() // 20_000)
    keyed = docs.withColumns({
        name: F.coalesce(F.col(source_column).cast("string"), F.lit("")), missing: F.col(source_column).isNull(),
        order: F.xxhash64(id_column, text_column),
        size: F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1}).withColumn(
        bucket, F.pmod(F.shiftright(order, 20), F.lit(ranges)))
    source = [name, missing]
    volumes = settle(keyed.groupBy(*source, bucket).agg(F.sum(size).alias("bytes")))
    before = volumes.select(*source, bucket, F.coalesce(F.sum("bytes").over(Window.partitionBy(*source).orderBy(
        bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    totals = volumes.groupBy(*source).agg(F.sum("bytes").alias("bytes")).orderBy(*source).collect()
    targets = [r["bytes"] ** volume_power if weights is None else float(weights.get(None if r[1] else r[0], 1.0))
               for r in totals]
    blocks = [-(-r["bytes"] // block_bytes) for r in totals]
    sources, numbers, shares = schedule(blocks, targets)
    plan = spark.createDataFrame(pa.table({
        name: pa.array([r[0] for r in totals], pa.string()).take(pa.array(sources)),
        missing: pa.array([r[1] for r in totals], pa.bool_()).take(pa.array(sources)),
        "mix_block": numbers, "mix_slot": np.arange(len(sources)), "mix_share": shares}))
    if len(sources) <= BROADCAST_BLOCKS:
        plan = F.broadcast(plan)

    running = Window.partitionBy(*source, bucket).orderBy(order, id_column).rowsBetween(Window.unboundedPreceding, -1)
    kept = [F.col(f"d.`{c}`") for c in docs.columns]
    placed = keyed.withColumn(position, F.coalesce(F.sum(size).over(running), F.lit(0))).alias("d").join(
        before.alias("b"), [*source, bucket]).select(
        *kept, *source, (F.col(f"d.{position}") + F.col("b.before")).alias(position))
    block = F.floor(F.col(f"d.{position}") / block_bytes)
    return placed.alias("d").join(
        plan.alias("p"), (F.col(f"d.{name}") == F.col(f"p.{name}")) & (F.col(f"d.{missing}") == F.col(f"p.{missing}"))
        & (block == F.col("p.mix_block"))).select(
        *kept, "p.mix_slot", (F.col(f"d.{position}") % block_bytes).alias("mix_offset"), "p.mix_block", "p.mix_share")
