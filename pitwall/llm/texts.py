"""Small helpers for jobs that pass texts through Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str, chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows of about ``chars`` characters, with their texts (null: empty).

    A single longer text makes a slice of its own, so memory follows the longest text and not the batch.
    """
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, size in enumerate([*sizes, None]):
        if size is None or (total and total + size > chars):
            if i > start:
                yield batch.slice(start, i - start), [t or "" for t in texts.slice(start, i - start).to_pylist()]
            start, total = i, 0
        total += size or 0
