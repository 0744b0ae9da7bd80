"""Byte-level BPE encoding and decoding as a tree reduction.

Token sequences form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. A long piece
is therefore encoded as two halves that are joined, and a join looks only at the boundary.
It re-encodes a window around the boundary, growing until the outermost tokens of the window
fit their neighbours. Two neighbouring tokens fit when their joint bytes encode to just these
two tokens. A sequence in which all neighbours fit is the encoding of its bytes: the first
merge that crossed a border between two of its tokens would also cross it when the two are
encoded alone. So nothing outside an accepted window can change.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderlens.llm.text_batches import filled, text_slices

#: How text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 6
CACHED_PIECES = 600_000
CACHED_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes texts to token ids and back under one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._pieces = regex.compile(pattern).findall
        self._loose_space = regex.compile(r" \s").search
        self._fits: dict[tuple[int, int], bool] = {}
        self._leaves: dict[bytes, list[int]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours by rank, leftmost first among equals, until no pair is a token."""
        ranks, n = self.ranks, len(piece)
        after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            if not alive[i] or after[i] >= n or after[after[i]] != end:
                continue
            alive[after[i]] = False
            after[i] = end
            if end < n:
                before[end] = i
                if (rank := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if before[i] >= 0 and (rank := ranks.get(piece[before[i] : end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        return [ranks[piece[i : after[i]]] for i in range(n) if alive[i]]

    def _leaf(self, piece: bytes) -> list[int]:
        found = self._leaves.get(piece)
        if found is None:
            if len(self._leaves) >= CACHED_PIECES:
                self._leaves.clear()
            found = self.merge(piece)
            if len(piece) <= 2 * LEAF_BYTES:
                self._leaves[piece] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= CACHED_PIECES:
                self._fits.clear()
            known = self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
            self._fits[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the joint bytes of two encoded sequences."""
        start, stop, middle, step = len(left), 0, [], 1
        while True:
            first = middle[0] if middle else (right[0] if right else None)
            last = middle[-1] if middle else (left[-1] if left else None)
            left_fits = start == 0 or first is None or self.fits(left[start - 1], first)
            right_fits = stop == len(right) or last is None or self.fits(last, right[stop])
            if left_fits and right_fits:
                return left[:start] + middle + right[stop:]
            if not left_fits:
                start = max(0, start - step)
            if not right_fits:
                stop = min(len(right), stop + step)
            middle = self._leaf(b"".join(map(self.token_bytes.__getitem__, left[start:] + right[:stop])))
            step *= 2

    def _reduce(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self._leaf(piece)
        half = len(piece) // 2
        return self.join(self._reduce(piece[:half]), self._reduce(piece[half:]))

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern; a piece that is a token is that token."""
        data = piece.encode()
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self._reduce(data)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text.

        Where each space is followed by a visible character, no piece crosses the border in
        front of a space, so words with their leading space are cut and encoded once each.
        """
        if self._loose_space(text) or text.endswith(" "):
            parts = self._pieces(text)
        else:
            parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else self._pieces(text)
        known, ids = self._words, []
        for part in parts:
            found = known.get(part)
            if found is None:
                found = tuple(i for piece in self._pieces(part) for i in self.encode_piece(piece))
                if len(known) >= CACHED_WORDS:
                    known.clear()
                if len(part) <= 64:
                    known[part] = found
            ids.extend(found)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, concatenated up a tree of halves."""
        if len(ids) <= 4096:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_codecs: dict[str, BytePairCodec] = {}


def codec(ranks_path: str) -> BytePairCodec:
    """The codec of a rank file, kept for the life of the Python worker."""
    if ranks_path not in _codecs:
        _codecs[ranks_path] = BytePairCodec(read_ranks(ranks_path))
    return _codecs[ranks_path]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text: ``doc_id, ids``. A null text has no tokens; repeated rows stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(ranks_path)
        for part in text_slices(batches):
            ids = [np.array(tool.encode(text), np.int32) for text in filled(part["text"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and report digests of both.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by spaces) and ``decoded_sha256`` (of the decoded bytes). Null texts count as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(ranks_path)
        decimal = list(map(str, range(len(tool.token_bytes))))
        for part in text_slices(batches):
            counts, encoded, decoded = [], [], []
            for text in filled(part["text"]).to_pylist():
                ids = tool.encode(text)
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(tool.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
