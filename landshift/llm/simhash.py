"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a whole text in 64 bits; texts that share most of their
shingles differ in few of them. Pairs are found by pigeonhole: of the blocks
into which a fingerprint is split, two fingerprints that differ in d bits
agree on all but d, so the join is on combinations of the remaining blocks.
Equal fingerprints are merged before the join, so copies cost nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from landshift.llm.buckets import local_components, meeting_groups
from landshift.llm.components import connected_components, settle
from landshift.llm.frames import whole_groups, word_runs

SEED = 42
GROUP = ["blocks", "value", "low", "high"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 majority bits over the XXH64 hashes of all word shingles; no words give 0."""
    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in word_runs(text):
        held += words
        if len(held) < shingle_words:
            continue
        joined = b" ".join(held)
        ends = np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1)
        starts = [0, *ends[:len(held) - shingle_words].tolist()]
        stops = (ends[shingle_words - 1:] - 1).tolist()
        shingles = [joined[i:j] for i, j in zip(starts, stops)]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(shingles)
        held = held[len(held) - shingle_words + 1:]
    if not total and held:
        return xxh64_intdigest(b" ".join(held), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the signed 64-bit integer of the same bits."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema.names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary")).mapInArrow(run, schema)


def near_links(prints: DataFrame, max_bits: int, spare_blocks: int, part_rows: int) -> DataFrame:
    """Links (node, to) that join all distinct fingerprints at ``max_bits`` or fewer differing bits."""
    count = max_bits + spare_blocks
    edges = [round(i * 64 / count) for i in range(count + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    entries = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(signed(sum(c)))).alias("value"))
        for i, c in enumerate(combinations(masks, spare_blocks))])).alias("key")).select("fingerprint", "key.*")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            value = table["fingerprint"].to_numpy()
            part = table["part"].to_numpy()
            crossing = table["low"].to_numpy() != table["high"].to_numpy()
            change = np.zeros(len(value), bool)
            for k in GROUP:
                column = table[k].to_numpy()
                change[1:] |= column[1:] != column[:-1]
            group = np.cumsum(change)
            here, found, step = np.arange(len(value)), [], 0
            while True:  # every row against the one ``step`` places further on, as long as groups reach that far
                step += 1
                here = here[here + step < len(value)]
                here = here[group[here] == group[here + step]]
                if not len(here):
                    break
                near = np.bitwise_count((value[here] ^ value[here + step]).view(np.uint64)) <= max_bits
                near &= ~crossing[here] | (part[here] != part[here + step])
                found.append(np.stack([here[near], here[near] + step]))
            if not found:
                continue
            a, b = np.concatenate(found, axis=1)
            root = local_components(len(value), a, b)
            linked = np.flatnonzero(root != np.arange(len(value)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["node", "to"])

    return meeting_groups(entries, ["blocks", "value"], "fingerprint", part_rows).mapInArrow(link, "node long, to long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, spare_blocks: int = 2,
                   part_rows: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    Returns one row per input row: the id column, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id in its group. Links are
    followed all the way, so two documents of a group may differ in more bits.
    Null and empty texts have fingerprint zero and are linked like any other;
    texts shorter than a shingle are one shingle. Ids may repeat or be null and
    may have any type that can be ordered; other columns are not carried.
    """
    prints = settle(fingerprints(docs, shingle_words, id_column, text_column))
    classes = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("lowest")))
    labels = connected_components(near_links(classes, max_bits, spare_blocks, part_rows))
    labelled = classes.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = labelled.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
