"""Links between the tokens of two tokenizers, counted with inverted pair bitmaps.

Both tokenizers cut the same bytes. Where a token of each ends, a group ends, and every token of the
first in a group is linked with every token of the second. Documents are dealt into chunks of bounded
size. Per chunk, each linked id pair holds a compressed bitmap of the documents with the link, and
further planes with the binary digits of how often they hold it. Bitmaps are counted over all chunks,
and each pair's count then returns along its postings to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.text_batches import byte_view, filled, text_slices
from orderlens.sources.storage import fresh_folder

CHUNK_BYTES = 8 << 20
CHUNK_DOCUMENTS = 65_536
DOCUMENT_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
STORED_SCHEMA = (
    f"chunk long, doc_id long, place int, {DOCUMENT_FIELDS}, "
    "a int, b int, docs_at binary, docs binary, planes array<binary>"
)
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _large_binary(parts: Iterable[bytes]) -> pa.Array:
    return pa.array(parts, pa.large_binary())


def _data(values: pa.Array) -> np.ndarray:
    """The bytes of a binary array, end to end."""
    return byte_view(values.view(pa.large_string()))[0] if len(values) else np.zeros(0, np.uint8)


def _ends(values: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PairedTokenizers:
    """A byte-level BPE tokenizer (first) and a SentencePiece model (second) over the same texts."""

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_file=piece_path)
        shown = _printable_bytes()
        entries = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        special = self.first.get_added_tokens_decoder()
        self.first_bytes = _large_binary(b"" if i in special else bytes(shown[c] for c in x) for i, x in enumerate(entries))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = _large_binary(
            bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode()
            for i, x in enumerate(pieces)
        )
        # Pieces that go on after a space would make words depend on each other.
        self.words_apart = not any("▁" in x.lstrip("▁") for x in pieces)
        a, b = range(len(entries)), range(len(pieces))
        numbers = [[f"{i},".encode() for i in a], [f"{i}|".encode() for i in a]]
        numbers += [[f"{i},".encode() for i in b], [f"{i};".encode() for i in b]]
        self.numbers = _large_binary(chain.from_iterable(numbers))

    def encode(self, segments: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of segments that begin with a space, which the second tokenizer adds by itself."""
        first = [e.ids for e in self.first.encode_batch_fast(segments, add_special_tokens=False)]
        return first, self.second.encode([s[1:] for s in segments], num_threads=1)


def _cut(texts: pa.Array, words_apart: bool) -> tuple[pa.Array, np.ndarray]:
    """Each text with a space before it, cut where both tokenizers always cut.

    That is before a space that follows a character other than white space, unless the text ends
    there. Returns the segments and the n + 1 positions at which the texts' segments begin and end.
    """
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), filled(texts), pa.scalar("", pa.large_string()))
    data, offsets = byte_view(spaced)
    cuts = np.zeros(len(data) + 1, bool)
    if words_apart and len(data) > 3:
        before, second, third = data[2:-1], data[1:-2], data[:-3]
        # White space beyond ASCII: U+0085 and U+00A0, and some characters that begin with bytes E1 to E3.
        wide = ((second == 0xC2) & np.isin(before, (0x85, 0xA0))) | (
            (third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x9A, 0x80, 0x81))
        )
        cuts[3:-1] = (data[3:] == 0x20) & (before > 0x20) & ~wide
        cuts[offsets[1:] - 1] = False
    cuts[offsets] = True
    places = np.flatnonzero(cuts)
    segments = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data))
    return segments, np.searchsorted(places, offsets)


def _kept_bytes(ids: np.ndarray, sizes: np.ndarray, table: pa.Array, segments: pa.Array) -> np.ndarray:
    """Whether each segment's tokens joined give back its bytes."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(table).to_numpy(zero_copy_only=False)[ids])]).astype(np.int64)
    bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
    wanted = pc.binary_length(segments).to_numpy(zero_copy_only=False)
    same = np.diff(bounds) == wanted
    if not same.all():
        ids = ids[np.repeat(same, sizes)]
        segments = segments.filter(pa.array(same))
    owner = np.repeat(np.flatnonzero(same), wanted[same])
    same[owner[_data(table.take(pa.array(ids))) != byte_view(segments)[0]]] = False
    return same


class AlignedSegments:
    """Groups and linked id pairs of distinct segments."""

    def __init__(self, tools: PairedTokenizers, segments: pa.Array):
        lists = tools.encode(segments.to_pylist())
        sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in lists]
        ids = [np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip(lists, sizes, strict=True)]
        tables = (tools.first_bytes, tools.second_bytes)
        self.usable = np.logical_and(*(_kept_bytes(i, n, t, segments) for i, n, t in zip(ids, sizes, tables, strict=True)))
        ids = [i[np.repeat(self.usable, n)] for i, n in zip(ids, sizes, strict=True)]
        self.n_a, self.n_b = (np.where(self.usable, n, 0) for n in sizes)

        ends = [np.cumsum(pc.binary_length(t).to_numpy(zero_copy_only=False)[i]).astype(np.int64) for i, t in zip(ids, tables, strict=True)]
        group_ends = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(group_ends, e) for e in ends]
        bytes_held = np.where(self.usable, pc.binary_length(segments).to_numpy(zero_copy_only=False), 0)
        owner = np.searchsorted(np.cumsum(bytes_held), group_ends)
        self.n_groups = np.bincount(owner, minlength=len(segments))
        in_group = [np.bincount(g, minlength=len(group_ends)) for g in groups]
        self.n_links = np.zeros(len(segments), np.int64)
        np.add.at(self.n_links, owner, in_group[0] * in_group[1])

        self._write_groups(tools, ids, groups, [group_ends[g] == e for g, e in zip(groups, ends, strict=True)])
        self._pair_up(ids, groups, owner, len(tools.second_bytes), len(group_ends))

    def _write_groups(self, tools: PairedTokenizers, ids: list, groups: list, last: list) -> None:
        """The groups of each segment as text, each group with a semicolon after it."""
        first = ids[0] + len(tools.first_bytes) * last[0]
        second = 2 * len(tools.first_bytes) + ids[1] + len(tools.second_bytes) * last[1]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        written = tools.numbers.take(pa.array(np.concatenate([first, second])[order]))
        bounds = np.concatenate([[0], _ends(written)])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])]
        self.written = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_data(written))]
        )

    def _pair_up(self, ids: list, groups: list, owner: np.ndarray, n_second: int, n_groups: int) -> None:
        """Linked pairs by segment, as ``a * n_second + b``, with how often a segment holds them."""
        held = []
        for i, g in zip(ids, groups, strict=True):
            keys, counts = np.unique(g << 32 | i, return_counts=True)
            held.append((keys >> 32, keys & 0xFFFFFFFF, counts))
        (g_a, a, count_a), (g_b, b, count_b) = held
        sizes_b = np.bincount(g_b, minlength=n_groups)
        partners = _ranges((np.cumsum(sizes_b) - sizes_b)[g_a], sizes_b[g_a])
        mine = np.repeat(np.arange(len(a)), sizes_b[g_a])
        self.pairs = a[mine] * n_second + b[partners]
        self.times = count_a[mine] * count_b[partners]
        self.pair_bounds = np.searchsorted(owner[g_a[mine]], np.arange(len(self.n_a) + 1))


def _compressed(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray, n_second: int) -> dict[str, pa.Array]:
    """Document bitmaps of the pairs, from rows sorted by pair and document.

    ``docs`` holds the bitmap's bytes other than zero and ``docs_at`` their places. Each further
    plane holds one binary digit of the number of links beyond the first, in the same places.
    """
    starts = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(docs >> 3, prepend=-1))
    bit = np.left_shift(1, docs & 7).astype(np.uint8)

    def merged(bits: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduceat(bits, starts) if len(starts) else bits

    own_pair = pairs[starts]
    first = np.flatnonzero(np.diff(own_pair, prepend=-1))
    bounds = np.append(first, len(starts))
    sizes = np.diff(bounds)
    more = np.maximum.reduceat(times - 1, starts[first]) if len(first) else first
    depth = np.frexp(more.astype(float))[1]  # binary digits of the largest number
    owner = np.repeat(np.arange(len(first)), sizes)
    planes, owners = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
    for digit in range(depth.max(initial=0)):
        held = depth[owner] > digit
        planes.append(merged(np.where((times - 1) >> digit & 1, bit, 0).astype(np.uint8))[held])
        owners.append(owner[held])
    order = np.argsort(np.concatenate(owners), kind="stable")
    plane_bytes = np.concatenate(planes)[order]

    def binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])

    return {
        "a": pa.array((own_pair[first] // n_second).astype(np.int32)),
        "b": pa.array((own_pair[first] % n_second).astype(np.int32)),
        "docs_at": binary((docs[starts] >> 3).astype("<u2"), 2 * bounds[1:]),
        "docs": binary(merged(bit), bounds[1:]),
        "planes": pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(depth)]), pa.int32()),
            binary(plane_bytes, np.cumsum(np.repeat(sizes, depth))),
        ),
    }


def align_chunk(tools: PairedTokenizers, texts: pa.Array) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
    """Counts and group digests of a chunk's documents, and the bitmaps of their linked pairs."""
    segments, bounds = _cut(texts, tools.words_apart)
    coded = segments.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    known = AlignedSegments(tools, coded.dictionary)
    n_segments = np.diff(bounds)
    place = np.repeat(np.arange(len(texts)), n_segments)
    filled_text = pc.greater(pc.binary_length(filled(texts)), 0).to_numpy(zero_copy_only=False)
    whole = filled_text & (np.bincount(place[~known.usable[codes]], minlength=len(texts)) == 0)
    codes, place = codes[whole[place]], place[whole[place]]

    def total(per_segment: np.ndarray) -> pa.Array:
        sums = np.zeros(len(texts), np.int64)
        np.add.at(sums, place, per_segment[codes])
        return pa.array(sums)

    written = known.written.take(pa.array(codes))
    ends = np.concatenate([[0], _ends(written)])[np.searchsorted(place, np.arange(len(texts) + 1))]
    text = memoryview(_data(written))
    digests = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:], strict=True)]

    held, times = np.unique(place * len(known.n_a) + codes, return_counts=True)
    segment = held % max(1, len(known.n_a))
    sizes = np.diff(known.pair_bounds)[segment]
    rows = _ranges(known.pair_bounds[segment], sizes)
    keys = known.pairs[rows] << 16 | np.repeat(held // max(1, len(known.n_a)), sizes)
    order = np.argsort(keys, kind="stable")
    keys, links = keys[order], (known.times[rows] * np.repeat(times, sizes))[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    links = np.add.reduceat(links, starts) if len(starts) else links
    postings = _compressed(keys[starts] >> 16, keys[starts] & 0xFFFF, links, len(tools.second_bytes))
    documents = {
        "place": pa.array(np.arange(len(texts), dtype=np.int32)),
        "n_a": total(known.n_a),
        "n_b": total(known.n_b),
        "n_groups": total(known.n_groups),
        "n_links": total(known.n_links),
        "groups_sha256": pa.array(digests, pa.string()),
    }
    return documents, postings


_tools: dict[tuple[str, str], PairedTokenizers] = {}


def _stored_batch(columns: dict[str, pa.Array], chunk: int, schema: pa.Schema) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns = columns | {"chunk": pa.array(np.full(n, chunk))}
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
    )


def _align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Rows of documents and rows of pair postings, chunk by chunk."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in STORED_SCHEMA.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = byte_level_path, piece_path
        if paths not in _tools:
            _tools[paths] = PairedTokenizers(*paths)
        chunk = TaskContext.get().partitionId() << 33
        for part in text_slices(batches, max_bytes=CHUNK_BYTES):
            for start in range(0, part.num_rows, CHUNK_DOCUMENTS):
                some = part.slice(start, CHUNK_DOCUMENTS)
                documents, postings = align_chunk(_tools[paths], some["text"])
                yield _stored_batch(documents | {"doc_id": some["doc_id"]}, chunk, schema)
                for rows in range(0, len(postings["a"]), 50_000):
                    yield _stored_batch({k: v.slice(rows, 50_000) for k, v in postings.items()}, chunk, schema)
                chunk += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, STORED_SCHEMA)


def _links() -> Column:
    """Links of a posting: each plane counts twice as much as the one before, the bitmap itself once."""
    weighted = F.transform("planes", lambda plane, i: F.call_function("shiftleft", F.bitmap_count(plane), i))
    return F.bitmap_count("docs") + F.aggregate(weighted, F.lit(0).cast("long"), lambda x, y: x + y)


def count_pairs(postings: DataFrame) -> DataFrame:
    """Per linked pair: documents that hold it, links in all, and whether no pair of ``a`` is in more documents."""
    pairs = postings.groupBy("a", "b").agg(F.sum(F.bitmap_count("docs")).alias("n_docs"), F.sum(_links()).alias("n_links"))
    highest = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    return pairs.join(highest, "a").select("a", "b", "n_docs", "n_links", (F.col("n_docs") == F.col("most")).alias("best"))


def _score_documents(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """Add up, per document of one chunk, the counts that its pairs' postings bring back."""
    documents = documents.sort_by("place")
    n_best, count_sum = (np.zeros(documents.num_rows, np.int64) for _ in range(2))
    for part in postings.to_batches(max_chunksize=50_000):
        held, planes = part["docs"], part["planes"]
        sizes = pc.binary_length(held).to_numpy(zero_copy_only=False).astype(np.int64)
        at = _data(part["docs_at"].cast(pa.large_binary())).view("<u2").astype(np.int64)
        count, best = (part[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n_docs", "best"))

        def add(data: np.ndarray, places: np.ndarray, rows: np.ndarray, weight: np.ndarray) -> None:
            byte, bit = np.nonzero(np.unpackbits(data[:, None], axis=1, bitorder="little"))
            doc, row = places[byte] * 8 + bit, rows[byte]
            np.add.at(count_sum, doc, count[row] * weight[byte])
            np.add.at(n_best, doc, best[row] * weight[byte])

        rows = np.repeat(np.arange(len(sizes)), sizes)
        add(_data(held.cast(pa.large_binary())), at, rows, np.ones(len(rows), np.int64))
        depth = pc.list_value_length(planes).to_numpy(zero_copy_only=False).astype(np.int64)
        owner, digit = np.repeat(np.arange(len(depth)), depth), _ranges(np.zeros(len(depth), np.int64), depth)
        places = at[_ranges((np.cumsum(sizes) - sizes)[owner], sizes[owner])]
        weight = np.repeat(np.left_shift(1, digit), sizes[owner])
        add(_data(planes.flatten().cast(pa.large_binary())), places, np.repeat(owner, sizes[owner]), weight)
    scored = documents.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))
    return scored.select([f.split()[0] for f in RESULT_SCHEMA.split(", ")])


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all documents.

    The first result has one row per row of ``docs``: ``doc_id``, tokens of each tokenizer, groups,
    links, ``n_best`` (links whose pair is in as many documents as any pair of its first id),
    ``count_sum`` (over all links, how many documents hold the pair) and a digest of the groups. The
    second has one row per linked id pair, as ``count_pairs`` gives them. A text that is null or
    empty, or that a tokenizer doesn't keep byte by byte, has no tokens: zeros and an empty digest.
    A repeated row counts as one more document. Postings are stored once under the shared folder.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "token_alignment")
    _align(docs, byte_level_path, piece_path).write.parquet(path)

    def stored(condition: str, *columns: str) -> DataFrame:
        return spark.read.schema(STORED_SCHEMA).parquet(path).where(condition).select(*columns)

    postings = stored("a IS NOT NULL", "chunk", "a", "b", "docs_at", "docs", "planes")
    documents = stored("a IS NULL", "chunk", "doc_id", "place", *(f.split()[0] for f in DOCUMENT_FIELDS.split(", ")))
    pairs = count_pairs(postings)
    scored = postings.join(pairs.select("a", "b", "n_docs", "best"), ["a", "b"]).drop("a", "b")
    chunks = documents.groupBy("chunk").cogroup(scored.groupBy("chunk"))
    return chunks.applyInArrow(_score_documents, RESULT_SCHEMA), pairs


def default_tokenizer_paths() -> tuple[str, str]:
    """The byte-level and the piece tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
