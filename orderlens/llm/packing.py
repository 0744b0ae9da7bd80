"""Packing of tokenized documents into training windows by the sum-of-squares rule.

Each task packs its documents online. A level array counts the partly filled windows by fill.
A document goes to the fill level, or to a new window, that leaves the smallest sum of squared
counts, which keeps windows of many different fills at hand. Documents of a window or more
fill windows of their own first. What remains in partly filled windows at the end of a task is
laid end to end and cut into full windows; the last tokens form windows whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlens.llm.text_batches import text_slices, words

WINDOW = 4096
END_OF_DOCUMENT = 2
CACHED_WORDS = 1_500_000
SEPARATOR = "\x01"
SLICE_BYTES = 16 << 20  # the more text at once, the more often a looked-up word recurs
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins words across white space.

    Each distinct word is tokenized once and kept; texts are put together from the words' ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.separator = self._encode([SEPARATOR])[0].tolist()
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)  # ids of all known words end to end
        self.bounds = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def _learn(self, new: list[str]) -> None:
        """Tokenize new words together, a separator word between each two."""
        alone = [w for w in new if SEPARATOR in w or len(w) > 200]
        joint = [w for w in new if not (SEPARATOR in w or len(w) > 200)]
        ids = self._encode(alone)
        sizes = [np.array([len(x) for x in ids], np.int64)]
        for i in range(0, len(joint), 1000):
            some = self._encode([f" {SEPARATOR} ".join(joint[i : i + 1000])])[0]
            words_end = np.append(np.flatnonzero(some == self.separator[0]), len(some))
            ids.append(some[some != self.separator[0]])
            sizes.append(np.diff(words_end, prepend=-1) - 1)
        self.places.update(zip(alone + joint, range(len(self.places), len(self.places) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, *ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none."""
        codes, distinct, bounds = words(texts)
        distinct = distinct.to_pylist()
        if len(self.places) + len(distinct) > CACHED_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.places]:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        begins, sizes = self.bounds[places], self.bounds[places + 1] - self.bounds[places]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            size, begin = sizes[codes[a:b]], begins[codes[a:b]]
            ends = np.cumsum(size)
            yield self.ids[np.arange(ends[-1] if b > a else 0) + np.repeat(begin - ends + size, size)]


class SumOfSquaresPacker:
    """Online packing of pieces of less than a window, with a level array as its state."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # partly filled windows by fill; 0 and full stay 0
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple, size: int) -> list[tuple] | None:
        """Put a piece into a window; returns the pieces of the window if that filled it."""
        counts = self.levels[: self.window - size + 1]
        after = self.levels[size : self.window + 1]
        growth = 2 * (after - counts) + 2
        growth[0] -= 1  # a new window leaves no level
        growth[-1] = 1 - 2 * counts[-1]  # a filled window enters no level
        growth[1:][counts[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(growth))
        held = self.open[level].pop() if level else []
        if level:
            self.levels[level] -= 1
        held.append(piece)
        if level + size == self.window:
            return held
        self.levels[level + size] += 1
        self.open.setdefault(level + size, []).append(held)
        return None

    def rest(self) -> Iterator[tuple]:
        """The pieces of all partly filled windows, fullest first."""
        for level in sorted(self.open, reverse=True):
            for held in self.open[level]:
                yield from held


def _laid_out(pieces: Iterable[tuple], window: int) -> Iterator[list[tuple]]:
    """Lay pieces end to end and cut them into full windows, then into powers of two."""
    pieces = list(pieces)
    left = sum(len(ids) for _, _, ids, _ in pieces)
    room, held = 0, []
    for doc_id, start, ids, total in pieces:
        while len(ids):
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
            cut = ids[:room]
            held.append((doc_id, start, cut, total))
            start, ids, room, left = start + len(cut), ids[room:], room - len(cut), left - len(cut)
            if not room:
                yield held
                held = []


def pack_tokens(documents: Iterable[tuple[int, np.ndarray]], window: int = WINDOW) -> Iterator[list[tuple]]:
    """Windows as lists of ``(doc_id, start, ids, doc_tokens)`` pieces, from documents' token ids."""
    packer = SumOfSquaresPacker(window)
    for doc_id, ids in documents:
        whole = len(ids) - len(ids) % window
        for start in range(0, whole, window):
            yield [(doc_id, start, ids[start : start + window], len(ids))]
        if whole < len(ids):
            filled = packer.place((doc_id, whole, ids[whole:], len(ids)), len(ids) - whole)
            if filled:
                yield filled
    yield from _laid_out(packer.rest(), window)


_tokenizers: dict[str, WordTokenizer] = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens, with no padding.

    A document is its text's ids and one end token; a null or empty text is that token alone.
    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each input partition is packed by itself.
    Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tool = _tokenizers[tokenizer_path]
        end = np.array([END_OF_DOCUMENT], np.uint32)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for part in text_slices(batches, max_bytes=SLICE_BYTES):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tool.documents(part["text"]), strict=True):
                    yield doc_id, np.concatenate([ids, end])

        sequence, rows = TaskContext.get().partitionId() << 33, []
        for held in pack_tokens(documents(), window):
            offset = 0
            for doc_id, start, ids, total in held:
                crc = zlib.crc32(ids.astype("<u4").tobytes())
                rows.append((doc_id, start, len(ids), crc, total, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= 10_000:
                yield _piece_batch(rows)
                rows = []
        yield _piece_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES_SCHEMA)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def default_tokenizer_path() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
