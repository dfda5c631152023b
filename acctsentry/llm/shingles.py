"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from acctsentry.llm.byte_spans import mix, words

SHINGLE_WORDS = 5


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` lower-cased words, sorted.
    A text with fewer words has its whole word sequence as its only shingle;
    one without words, or null, has none."""
    *_, hashes, offsets = words(column)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64))
    joined = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(factors):
        joined[: len(hashes) - i] += hashes[i:] * factor
    joined = mix(joined)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        elif b > a:
            yield mix((hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield joined[:0]
