"""Choosing documents that read like a target collection, by importance resampling.

Every word and word pair of a text falls into one of a fixed number of
buckets, by its CRC-32. A bucket's gain is the log ratio of its share in the
target texts to its share in all documents, and a document's weight is the
mean gain of its words and pairs. Seeded Gumbel noise on the weights turns
the highest scores into a random draw in proportion to them.

A small head of frequent words and pairs makes up most of any text. Their
CRC states and buckets are computed once and sent to all tasks; the long tail
is hashed where it occurs, continuing the state of the word before it. Both
ways give the same buckets, so totals and weights are exact whatever the head.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landshift.llm.components import settle
from landshift.llm.frames import word_runs

#: Turns A-Z into a-z, and every ASCII character but letters and digits into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
HEAD_SIZE, HEAD_WORD_BYTES = 1 << 16, 64
STRETCH_WORDS = 1 << 20


class Positions(dict):
    """Places of the head words; -1 for any other."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass(frozen=True)
class Head:
    """Frequent words with their CRC states, and frequent pairs (first place x words + second place) with their buckets."""

    words: Positions
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray


def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words (``second`` null) and pairs that are frequent in a task's texts, and of all features (both null).

    Features are counted in stretches of about a million words; those too rare in a stretch are left out there.
    """
    found, total, held = Counter(), 0, []
    places: defaultdict[bytes, int] = defaultdict(count(1).__next__)

    def settle_stretch() -> None:
        """Add up the frequent features of the words held, texts being parted by 0."""
        nonlocal total
        run = np.concatenate([[0], *held])
        names = [None, *places]
        pairs = (run[:-1] << 32 | run[1:])[(run[:-1] > 0) & (run[1:] > 0)]
        least = max(1, (np.count_nonzero(run) + len(pairs)) // (2 * HEAD_SIZE))
        words = np.bincount(run, minlength=len(names))
        for i in np.flatnonzero(words[1:] >= least) + 1:
            found[names[i], None] += int(words[i])
        for pair, n in zip(*(x.tolist() for x in np.unique(pairs, return_counts=True))):
            if n >= least:
                found[names[pair >> 32], names[pair & 0xFFFFFFFF]] += n
        total += np.count_nonzero(run) + len(pairs)
        held.clear()
        places.clear()
        places.default_factory = count(1).__next__

    size = 0
    for batch in batches:
        for text in batch.column(0):
            for words in word_runs((text.as_py() or b"").translate(FOLD)):
                held.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
                size += len(words)
            held.append(np.zeros(1, np.int64))
            if size > STRETCH_WORDS:
                settle_stretch()
                size = 0
    if held:
        settle_stretch()
    kept = [(k, n) for k, n in found.items() if 2 * HEAD_SIZE * n >= total and max(map(len, filter(None, k))) <= HEAD_WORD_BYTES]
    kept.append(((None, None), total))
    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k, _ in kept], pa.binary()), pa.array([k[1] for k, _ in kept], pa.binary()),
                                      pa.array([n for _, n in kept], pa.int64())], ["first", "second", "n"])


def find_head(texts: DataFrame, buckets: int) -> Head:
    """The words and pairs that each make up at least 1 in ``HEAD_SIZE`` of all features, so at most that many."""
    counts = settle(texts.mapInArrow(count_frequent, "first binary, second binary, n long").groupBy(
        "first", "second").agg(F.sum("n").alias("n")))
    total = counts.where("first is null").select("n").first()
    frequent = counts.where((F.col("n") * HEAD_SIZE >= (total[0] if total else 0)) & F.col("first").isNotNull()).collect()
    words = Positions({bytes(w): i for i, w in enumerate(sorted(r["first"] for r in frequent if r["second"] is None))})
    states = np.array([crc32(w) for w in words], np.int64)
    pairs = {words[bytes(a)] * len(words) + words[bytes(b)]: crc32(b"%b %b" % (a, b)) % buckets for a, b, _ in frequent
             if b is not None and bytes(a) in words and bytes(b) in words}
    codes = np.array(sorted(pairs), np.int64)
    return Head(words, states, codes, np.array([pairs[c] for c in codes.tolist()], np.int64))


def feature_buckets(text: bytes, head: Head, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each slice of a text, its number of words and the buckets of its words and pairs."""
    last_words, last_places, last_states = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    for words in word_runs(text.translate(FOLD)):
        places = np.fromiter(map(head.words.__getitem__, words), np.int64, len(words))
        states = head.states[places] if len(head.states) else np.zeros(len(words), np.int64)
        tail = places < 0
        states[tail] = np.fromiter(map(crc32, compress(words, tail.tolist())), np.int64)

        run = last_words + words
        before, after = np.concatenate([last_places, places])[:-1], np.concatenate([last_places, places])[1:]
        opened = np.concatenate([last_states, states])[:-1]
        codes = np.where((before < 0) | (after < 0), -1, before * len(head.words) + after)
        pairs = np.zeros(len(codes), np.int64)
        known = np.zeros(len(codes), bool)
        if len(head.pairs):
            at = np.minimum(np.searchsorted(head.pairs, codes), len(head.pairs) - 1)
            known = head.pairs[at] == codes
            pairs = head.pair_buckets[at]
        endings = map(b" ".__add__, compress(run[1:], (~known).tolist()))
        pairs[~known] = np.fromiter(map(crc32, endings, opened[~known].tolist()), np.int64) % buckets
        yield len(words), np.concatenate([states % buckets, pairs])
        last_words, last_places, last_states = words[-1:], places[-1:], states[-1:]


def bucket_totals(texts: DataFrame, head: Broadcast, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py() or b"", head.value, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the source, one added to each bucket, in thousandths."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, head: Broadcast, id_column: str, text_column: str) -> DataFrame:
    """(id, n_words, n_features, weight) of every row; the weight is the floored mean gain of its features, 0 without any."""
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), *[
        T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]])
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = features = total = 0
                for n, found in feature_buckets(text.as_py() or b"", head.value, len(sent.value)):
                    words, features, total = words + n, features + len(found), total + int(sent.value[found].sum())
                rows.append((words, features, total // features if features else 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, pa.int64()) for x in zip(*rows)]], schema.names)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary")).mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, in proportion to how much they read like the ``target`` texts.

    Returns one row per document: its id, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight plus noise that only seed and id decide) and
    ``rank`` in the draw from 1, null where not drawn; equal scores go to the
    smaller id. Only documents of at least ``least_words`` words can be drawn.
    Null and empty texts have no features and weight 0. Rows that repeat an id
    share its noise and are drawn each for itself; null ids share theirs and
    come first. Without target texts, weights still follow from the documents
    alone. Other columns are not carried. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts, wanted = (df.select(F.col(text_column).cast("binary")) for df in (docs, target))
    head = spark.sparkContext.broadcast(find_head(texts, buckets))
    gains = bucket_gains(bucket_totals(texts, head, buckets), bucket_totals(wanted, head, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    noise = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = settle(weigh(docs, gains, head, id_column, text_column).withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))), "able": (F.col("n_words") >= least_words).cast("long")}))

    # Scores are whole numbers between narrow bounds and noise spreads the documents over them, so there are
    # few different ones and no one is common: ranks start from a count for each and go on within it.
    counts = scored.where("able = 1").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    above = counts.select("score", F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    within = F.sum("able").over(Window.partitionBy("score").orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    rank = F.col("above") + F.col("within")
    return scored.withColumn("within", within).join(F.broadcast(above), "score", "left").select(
        F.col("id").alias(id_column), "n_words", "n_features", "weight", "score",
        F.when((F.col("able") == 1) & (rank <= drawn), rank).alias("rank"))
