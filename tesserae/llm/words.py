"""Words of text columns as integer codes, for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of several texts; ``starts`` has one entry more than there are texts."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: list[str]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each, one row at least.

    After each batch Arrow gives back the memory that it no longer uses; Python workers outlive their tasks and
    would keep it while others need it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def encode_words(texts: pa.Array, separators: str = " \n\t\r") -> Words:
    """Cut every text at each single separator character; a null text counts as empty.

    Neighbouring separators give empty words, so a word's place in its text is the summed length of
    the words before it plus one character for each. An empty text has one empty word.
    """
    texts = pc.fill_null(texts, "")
    for separator in separators[1:]:
        texts = pc.replace_substring(texts, separator, separators[0])
    lists = pc.split_pattern(texts, separators[0])
    words = pc.dictionary_encode(lists.flatten())
    return Words(words.indices.to_numpy(), lists.offsets.to_numpy().astype(np.int64), words.dictionary.to_numpy(zero_copy_only=False).tolist())
