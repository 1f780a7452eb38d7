"""Bounded slices of Arrow batches and of long texts for Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` bytes of ``column`` (one longer value stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def word_runs(text: bytes, width: int, most: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The whitespace-separated words of a text in runs of bounded size.

    Each run after the first repeats the last ``width - 1`` words of the run
    before it, so every window of ``width`` words lies in exactly one run.
    A text with fewer words than ``width`` gives one run with all of them.
    """
    if len(text) <= most:
        yield text.split()
        return
    held: list[bytes] = []
    start, first = 0, True
    while start < len(text):
        end = start + most
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = held + text[start:end].split()
        start = end
        if len(words) >= width or first and start >= len(text):
            yield words
            held, first = words[len(words) - width + 1:] if width > 1 else [], False
        else:
            held = words
    if first and held:
        yield held
