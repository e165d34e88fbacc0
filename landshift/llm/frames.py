"""Small helpers shared by the training-data jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def unused(df: DataFrame, stem: str) -> str:
    """A column name starting from ``stem`` that ``df`` does not have in any letter case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = "_" + stem
    return stem


def word_runs(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, lower-cased in A-Z, as lists from slices of about ``size`` bytes.

    Words are runs of anything but ASCII white space. Slices end at white
    space, so memory stays bounded however long the text is.
    """
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            gap = SPACE.search(text, end)
            end = gap.start() if gap else len(text)
        words = text[start:end].lower().split()
        if words:
            yield words
        start = end


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches of a partition sorted by ``keys`` so that no group is cut.

    Each table holds one or more complete groups, about as many rows as the
    incoming batches; at most one group is carried over between batches.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        low, high = 0, batch.num_rows - 1
        while low < high:  # first row of the last group
            middle = (low + high) // 2
            if [batch.column(k)[middle] for k in keys] == last:
                high = middle
            else:
                low = middle + 1
        if held and (low or [held[-1].column(k)[held[-1].num_rows - 1] for k in keys] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, low)])
            held = []
        elif low:
            yield pa.Table.from_batches([batch.slice(0, low)])
        held.append(batch.slice(low))
    if held:
        yield pa.Table.from_batches(held)
