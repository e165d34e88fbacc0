"""Scoring texts with an n-gram model in a log-frequency Bloom filter.

The filter stores how often each word and word pair occurs in the training
texts, rounded down to a power of two: an n-gram seen c times is entered once
for each of the levels 1, 2, ... up to floor(log2 c) + 1. Its count is read
back by probing level after level until one is missing, so no n-gram is ever
stored. The filter goes to every worker in slices of bounded size, one for
each pass over the texts, and gives smoothed probabilities for any text.

Exact word counts are needed too, for the plain score that the model is held
against. Frequent words travel with the filter; the others are looked up in a
join, one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from landshift.llm.components import settle
from landshift.llm.frames import word_runs

#: The end of a text, a token of its own; it also stands before the first word.
END = np.uint64(xxh64_intdigest(b"") & ~1)
SEGMENT_BITS = 12
CACHED_WORDS = 300_000
FLUSH_TOKENS, SCORE_TOKENS = 1 << 21, 1 << 19
#: Shares of the word-pair estimate against the single word; a text is scored under each.
PAIR_SHARES = (0.25, 0.5, 0.75, 0.95)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words of a task; the lowest bit is 0 for single words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word) & ~1
        return found

    def tokens(self, text: bytes) -> list[np.ndarray]:
        runs = [np.fromiter(map(self.__getitem__, run), np.uint64, len(run)) for run in word_runs(text)]
        return [*runs, np.array([END])]


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; the lowest bit is 1 for pairs."""
    before = np.concatenate([[END], tokens[:-1]])
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + tokens
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed | np.uint64(1)


def places(keys: np.ndarray, level: np.ndarray | int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of each (key, level) in a filter, and the four bits it sets there."""
    x = (keys + np.uint64(0xA0761D6478BD642F) * np.asarray(level, np.uint64)) * np.uint64(0xE7037ED1A0B428DB)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x8EBC6AF09C88C6E3)
    x ^= x >> np.uint64(33)
    segment = (keys >> np.uint64(64 - SEGMENT_BITS)).astype(np.intp)
    size = (starts[segment + 1] - starts[segment]).astype(np.uint64)
    cell = starts[segment] + (((x >> np.uint64(32)) * size) >> np.uint64(32)).astype(np.int64)
    one, six = np.uint64(1), np.uint64(63)
    bits = (one << (x & six)) | (one << (x >> np.uint64(6) & six)) | (one << (x >> np.uint64(12) & six)) | (
        one << (x >> np.uint64(18) & six))
    return cell, bits


def build_segment(keys: np.ndarray, counts: np.ndarray, entry_bits: int) -> np.ndarray:
    """Filter cells for the n-grams of one segment."""
    levels = np.log2(counts).astype(np.int64) + 1
    cells = np.zeros(max(1, int(levels.sum()) * entry_bits // 64), np.uint64)
    starts = np.zeros((1 << SEGMENT_BITS) + 1, np.int64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = keys[levels >= level]
        if len(own):
            starts[int(own[0] >> np.uint64(64 - SEGMENT_BITS)) + 1] = len(cells)
            np.bitwise_or.at(cells, *places(own, level, starts))
    return cells


@dataclass(frozen=True)
class CountFilter:
    """``cells`` of some segments in a row, where each starts, and exact counts of the frequent words.

    Segments that it does not hold have no cells.
    """

    cells: np.ndarray
    starts: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Count level of each key, 0 where it was not seen or is not held, by probing level after level."""
        held = np.diff(self.starts) > 0
        found, left, level = np.zeros(len(keys), np.uint8), np.flatnonzero(
            held[(keys >> np.uint64(64 - SEGMENT_BITS)).astype(np.intp)]), 0
        while len(left):
            level += 1
            cell, bits = places(keys[left], level, self.starts)
            left = left[self.cells[cell] & bits == bits]
            found[left] = level
        return found

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Exact count of frequent words, -1 for the others."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.frequent_counts[at], -1)


@dataclass(frozen=True)
class NgramModel:
    """Exact word counts as a table of (word, seen), the tokens and distinct tokens in all, and the filter.

    The filter is a table of (segment, cells) with the number of cells of each
    segment; ``slices`` are the ranges of segments that are sent out together.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    segments: DataFrame
    sizes: np.ndarray
    slices: list[tuple[int, int]]
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def load(self, first: int, end: int) -> CountFilter:
        """The filter of a range of segments, put together one by one, so that the driver holds it once."""
        inside = np.arange(len(self.sizes))
        starts = np.cumsum([0, *np.where((inside >= first) & (inside < end), self.sizes, 0)])
        cells = np.zeros(starts[-1], np.uint64)
        for r in self.segments.where(F.col("segment").between(first, end - 1)).toLocalIterator():
            cells[starts[r["segment"]]:starts[r["segment"] + 1]] = np.frombuffer(r["cells"], np.uint64)
        return CountFilter(cells, starts, self.frequent, self.frequent_counts)


def cut_slices(sizes: np.ndarray, most_cells: int) -> list[tuple[int, int]]:
    """Ranges of segments of at most ``most_cells`` cells, or of one segment; together they hold all."""
    cuts, held = [0], 0
    for segment, size in enumerate(sizes.tolist()):
        if held and held + size > most_cells:
            cuts.append(segment)
            held = 0
        held += size
    return list(zip(cuts, [*cuts[1:], len(sizes)]))


def count_ngrams(docs: DataFrame, text_column: str) -> DataFrame:
    """(segment, key, seen) of words and word pairs, summed over stretches of each task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate(held)
            for keys in (tokens, pair_keys(tokens)):
                keys, seen = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys >> np.uint64(64 - SEGMENT_BITS)).astype(np.int32)), pa.array(keys.view(np.int64)),
                     pa.array(seen.astype(np.int64))], ["segment", "key", "seen"])

        for batch in batches:
            for text in batch.column(0):
                runs = hashes.tokens(text.as_py() or b"")
                held += runs
                size += sum(map(len, runs))
                if size >= FLUSH_TOKENS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return docs.select(F.col(text_column).cast("binary")).mapInArrow(run, "segment int, key long, seen long")


def fit_ngrams(docs: DataFrame, filter_bytes: int = 128 << 20, entry_bits: int = 10, frequent_words: int = 1 << 20,
               text_column: str = "text") -> NgramModel:
    """Count the words and word pairs of all training texts and build the filter.

    The filter takes ``entry_bits`` bits per entry and holds every n-gram. It is
    sent out in slices of ``filter_bytes``, and scoring takes one pass over the
    texts for each. At most ``frequent_words`` words are sent along with exact counts. Null and empty
    texts are an end alone.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        keys, seen = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys.view(np.uint64))
        keys, seen = keys.view(np.uint64)[order], seen[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, seen = keys[first], np.add.reduceat(seen, first)
        segment = (keys >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(segment)) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            words = keys[a:b] & np.uint64(1) == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(segment[a])], pa.int32()),
                 pa.array([build_segment(keys[a:b], seen[a:b], entry_bits).tobytes()]),
                 pa.array([keys[a:b][words].view(np.int64)], pa.list_(pa.int64())),
                 pa.array([seen[a:b][words]], pa.list_(pa.int64()))], ["segment", "cells", "words", "seen"])

    built = settle(count_ngrams(docs, text_column).repartition("segment").mapInArrow(
        build, "segment int, cells binary, words array<long>, seen array<long>"))
    counts = built.select(F.explode(F.arrays_zip("words", "seen")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.seen").alias("seen"))

    # Counts above which at most ``frequent_words`` words lie, from the number of words with each power of two.
    powers = counts.groupBy(F.floor(F.log2("seen")).alias("power")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("seen").alias("tokens")).orderBy(F.desc("power")).collect()
    held = np.cumsum([r["words"] for r in powers])
    least = min([2 ** r["power"] for r, n in zip(powers, held) if n <= frequent_words], default=1 << 62)
    frequent = counts.where(F.col("seen") >= least).toArrow()
    words, seen = (frequent.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(words.view(np.uint64))

    sizes = np.zeros(1 << SEGMENT_BITS, np.int64)
    for r in built.select("segment", (F.octet_length("cells") / 8).cast("int").alias("size")).collect():
        sizes[r["segment"]] = r["size"]
    return NgramModel(counts, sum(r["tokens"] for r in powers), sum(r["words"] for r in powers),
                      built.select("segment", "cells"), sizes, cut_slices(sizes, filter_bytes // 8),
                      words.view(np.uint64)[order], seen[order])


def look_up(model: CountFilter, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact count of each token (-1 where unknown here), and the count levels of the others and of all pairs."""
    words, at = np.unique(tokens, return_inverse=True)
    exact, level = model.exact(words), np.zeros(len(words), np.uint8)
    level[exact < 0] = model.levels(words[exact < 0])
    return exact[at], np.stack([level[at], model.levels(pair_keys(tokens))], axis=1)


def score_tokens(exact: np.ndarray, levels: np.ndarray, end: int, starts: np.ndarray, total: int,
                 distinct: int) -> np.ndarray:
    """log10 probabilities of tokens, one row for each of ``PAIR_SHARES``; ``end`` is the count of ends.

    A pair estimate counts only where the pair before was known too: copied
    passages gain from it, while the filter's rare false hits hardly matter.
    """
    least, most = np.where(levels, 2.0 ** (levels.astype(float) - 1), 0).T, 2.0 ** levels[:, 0].astype(float) - 1
    low, high = np.where(exact < 0, least[0], exact), np.where(exact < 0, most, exact)
    alone = (low + 0.1) / (total + 0.1 * (distinct + 1))
    before = np.concatenate([[max(end, 1)], high[:-1]])
    before[starts[1:]] = max(end, 1)
    pair = least[1] / np.maximum(before, 1)
    known = np.concatenate([[False], levels[:-1, 1] > 0])
    known[starts] = False
    share = np.where(known, np.array(PAIR_SHARES)[:, None], 0)
    return np.log10(share * np.minimum(pair, 1) + (1 - share) * alone)


def score_documents(docs: DataFrame, model: NgramModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts under the model.

    Returns one row per input row: the id column, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training), ``base_score`` (sum of
    log10 of exactly smoothed word shares) and ``score``, the log10 probability
    under an even mixture of the plain words and of word pairs trusted to
    several degrees. So a text scores at most log10(5) below its plain score,
    and far above it where its word order is known. Null and empty texts are an
    end alone, ids may repeat or be null, and other columns are not carried.
    """
    context = docs.sparkSession.sparkContext
    total, distinct = model.tokens, model.distinct
    scale = np.log10(total + 0.1 * (distinct + 1))
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_column].dataType),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("plain", T.DoubleType()), T.StructField("paired", T.ArrayType(T.DoubleType())),
        T.StructField("rare", T.ArrayType(T.LongType()))])

    def passing(shared: Broadcast, last: bool):
        """One pass over (id, text, levels found so far): adds the levels of a slice, or with the last one scores."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, row = WordHashes(), TaskContext.get().partitionId() << 36

            def finish(texts: pa.RecordBatch, held: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
                nonlocal row
                tokens, starts = np.concatenate(held), np.cumsum([0, *lengths[:-1]])
                exact, levels = look_up(shared.value, tokens)
                if texts.num_columns > 2:
                    levels += np.frombuffer(b"".join(x.as_py() for x in texts.column(2)), np.uint8).reshape(-1, 2)
                if not last:
                    ends = np.cumsum([0, *lengths], dtype=np.int32) * np.int32(2)
                    found = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(levels)])
                    return pa.RecordBatch.from_arrays([texts.column(0), texts.column(1), found], ["id", "text", "levels"])
                paired = score_tokens(exact, levels, shared.value.exact(np.array([END]))[0], starts, total, distinct)
                frequent = exact >= 0
                plain = np.where(frequent, np.log10(np.maximum(exact, 0) + 0.1) - scale, 0)
                rare = np.add.reduceat((~frequent).astype(np.int64), starts)
                row += len(lengths)
                return pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row - len(lengths), row)), texts.column(0), pa.array(lengths, pa.int64()),
                    pa.array(np.add.reduceat(frequent.astype(np.int64), starts)), pa.array(np.add.reduceat(plain, starts)),
                    pa.array(np.add.reduceat(paired, starts, axis=1).T.tolist(), pa.list_(pa.float64())),
                    pa.ListArray.from_arrays(np.cumsum([0, *rare]).astype(np.int32), pa.array(tokens[~frequent].view(np.int64)))],
                    schema.names)

            for batch in batches:
                first, held, lengths, size = 0, [], [], 0
                for i, text in enumerate(batch.column(1)):
                    runs = hashes.tokens(text.as_py() or b"")
                    held += runs
                    lengths.append(sum(map(len, runs)))
                    size += lengths[-1]
                    if size >= SCORE_TOKENS:
                        yield finish(batch.slice(first, len(lengths)), held, lengths)
                        first, held, lengths, size = i + 1, [], [], 0
                if lengths:
                    yield finish(batch.slice(first, len(lengths)), held, lengths)

        return run

    scored = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    between = T.StructType([schema["id"], T.StructField("text", T.BinaryType()), T.StructField("levels", T.BinaryType())])
    for at, (first, end) in enumerate(model.slices, 1):
        last = at == len(model.slices)
        shared = context.broadcast(model.load(first, end))
        scored = settle(scored.mapInArrow(passing(shared, last), schema if last else between))
        shared.unpersist()
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("row").agg(
        F.count("seen").alias("seen_rare"),
        F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 0.1) - F.lit(float(scale))).alias("plain_rare"))
    joined = scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("seen_rare", F.lit(0))).alias("n_known"),
        (F.col("plain") + F.coalesce("plain_rare", F.lit(0.0))).alias("base_score"), "paired")
    best = F.greatest("base_score", F.array_max("paired"))
    chances = F.aggregate("paired", F.pow(F.lit(10.0), F.col("base_score") - best),
                          lambda s, x: s + F.pow(F.lit(10.0), x - best))
    return joined.withColumn("score", best + F.log10(chances / (len(PAIR_SHARES) + 1))).drop("paired")
