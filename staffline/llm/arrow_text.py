"""Reading text out of Arrow batches in bounded portions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 2 << 20


def text_portions(texts: pa.Array, budget: int = PORTION_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs ``(first row, texts)`` of about ``budget`` bytes of UTF-8 each.

    Whatever is built per word then stays bounded however many rows a batch
    holds; a longer text comes alone and whole. NULL counts as empty.
    """
    raw = pc.fill_null(texts.cast(pa.binary()), b"")
    ends = np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(raw):
        before = int(ends[first - 1]) if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + budget, "right")))
        yield first, raw.slice(first, stop - first).to_pylist()
        first = stop


def decoded(texts: list[bytes]) -> list[str]:
    """The texts as Python strings; bytes that are no UTF-8 become U+FFFD."""
    return [t.decode("utf-8", "replace") for t in texts]
