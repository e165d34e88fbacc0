"""Packing documents into fixed-length token sequences.

Each task packs the documents of its own input split as they stream by, so
nothing is shuffled and memory holds only the open sequences. The packer is
an online best fit: a document goes to the open sequence that it fills best.
Open sequences are found through a bitset in which bit f says that some
sequence has f free tokens, so finding one takes a shift and a lowest-bit test.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits text into the stretches that byte-pair merges never cross.
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
FLUSH_BYTES = 16 << 20
#: White space as in ``STRETCHES``, in runs so long that the search for stretches would overflow its stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def load_tokenizer(ranks: bytes):
    """The byte-pair tokenizer of a rank file; its end-of-text string is one token after the ranks."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=STRETCHES, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


def token_ids(tokenizer, text: str) -> array:
    """Token ids of a text; long white space is merged by itself, as the one stretch that it is."""
    ids, start = array("I"), 0
    encode = lambda part: tokenizer.encode(part, allowed_special="all") if END_OF_TEXT in part else tokenizer.encode_ordinary(part)
    for run in LONG_SPACE.finditer(text):
        # The last character before other text belongs to what follows.
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        ids.extend(encode(text[start:run.start()]))
        ids.extend(tokenizer._encode_single_piece(text[run.start():end]))
        start = end
    ids.extend(encode(text[start:]))
    return ids


def token_bytes(tokenizer, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    ids = token_ids(tokenizer, text)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class OpenSequences:
    """Bounded-space online best fit over sequences of ``size`` tokens."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.count = size, limit, 0
        self.free_bits = 0
        self.by_free: dict[int, list[list]] = defaultdict(list)

    def _take(self, free: int) -> list:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
            del self.by_free[free]
        self.count -= 1
        return found

    def add(self, length: int, item) -> Iterator[list]:
        """Place an item; yields the sequences that this closes."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, []
        sequence.append(item)
        free -= length
        if not free:
            yield sequence
            return
        self.by_free[free].append(sequence)
        self.free_bits |= 1 << free
        self.count += 1
        if self.count > self.limit:
            yield self._take((self.free_bits & -self.free_bits).bit_length() - 1)

    def close(self) -> Iterator[list]:
        while self.count:
            yield self._take((self.free_bits & -self.free_bits).bit_length() - 1)


def pieces(tokens: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """(piece, start, length) of a document: whole when it fits, else full pieces after a shorter first one."""
    total = len(tokens) // 4
    first = total if total <= size else total % size or size
    yield 0, 0, first
    for piece, start in enumerate(range(first, total, size), 1):
        yield piece, start, size


def pack_documents(docs: DataFrame, ranks: bytes, sequence_tokens: int = 2048, open_sequences: int = 256,
                   end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    ``ranks`` is the content of a byte-pair rank file. A document is its
    token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents longer than a sequence are cut. Returns one row per piece:
    the id column, ``piece``, ``start`` (its first token in the document),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``sequence_id``
    and ``offset`` (its place in the sequence, gapless from 0). Repeated rows
    are packed each on their own, null ids stay null, other columns are not
    carried, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        sequences = OpenSequences(sequence_tokens, open_sequences)
        next_id = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        held, id_arrow = 0, None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [id_arrow, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        def seal(closed: Iterator[list]) -> int:
            nonlocal next_id
            size = 0
            for sequence in closed:
                offset = 0
                for doc_id, piece, start, length, tokens in sequence:
                    rows.append((doc_id, piece, start, length, tokens, next_id, offset))
                    offset += length
                    size += len(tokens)
                next_id += 1
            return size

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = token_bytes(tokenizer, text.as_py() or "") + end
                for piece, start, length in pieces(tokens, sequence_tokens):
                    item = (doc_id, piece, start, length, tokens[4 * start:4 * (start + length)])
                    held += seal(sequences.add(length, item))
                if held > FLUSH_BYTES:
                    held = 0
                    yield flush()
        if id_arrow is not None:
            seal(sequences.close())
            yield flush()

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, schema)
