"""Arrow text columns in pieces of bounded size, and their bytes as one NumPy array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no slice holds more than ``max_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty texts."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 offsets at which texts begin and end."""
    texts = filled(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, byte_map: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space, as codes into the distinct words.

    Returns the code of every word in order, the distinct words, and the n + 1 positions at
    which each text's words begin and end. ``byte_map`` (256 bytes) is applied to the text
    first; it must map the bytes of multi-byte characters to themselves.
    """
    data, offsets = byte_view(texts)
    table = np.arange(256, dtype=np.uint8) if byte_map is None else byte_map
    mapped = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(table[data]))
    split = pc.ascii_split_whitespace(mapped)
    flat = split.flatten()
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    filled_words = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    if len(filled_words) and not filled_words.all():
        keep = filled_words[codes]
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        codes = codes[keep]
    return codes, coded.dictionary, bounds.astype(np.int64)
