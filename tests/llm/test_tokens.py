import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from orderlens.llm import byte_bpe, packing

PARTS = ["th", "The ", "ing", "  ", " ", "\n", "\t", "é", "ß", "日本", "12", ".", "!!", "'s", "\r\n", "\x00", "\x01", "<|endoftext|>"]


def texts(n=400):
    rng = random.Random(5)
    return [None, "", " ", "a" * 3000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(n)]


def test_ids_equal_the_reference_library_and_decode_to_the_text(make_docs):
    path = byte_bpe.default_ranks_path()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    given = texts()
    found = {r.doc_id: r.ids for r in byte_bpe.encode_documents(make_docs(given), path).collect()}
    assert [found[i] for i in range(len(given))] == [own.encode_ordinary(t or "") for t in given]
    codec = byte_bpe.codec(path)
    assert all(codec.decode(found[i]) == (t or "").encode() for i, t in enumerate(given))
    assert byte_bpe.token_digests(make_docs([]), path).count() == 0


def test_join_of_any_two_parts_encodes_the_whole():
    codec = byte_bpe.codec(byte_bpe.default_ranks_path())
    rng = random.Random(1)
    for _ in range(300):
        word = "".join(rng.choices("abdeghinorst", k=rng.randint(2, 30))).encode()
        cut = rng.randrange(len(word))
        assert codec.join(codec.merge(word[:cut]), codec.merge(word[cut:])) == codec.merge(word)


def test_pieces_cover_every_document_once_without_padding(make_docs):
    given = [*texts(), "word " * 9000]
    tool = Tokenizer.from_file(packing.default_tokenizer_path())
    tool.encode_special_tokens = True
    want = {i: [*tool.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(given)}
    rows = packing.pack_documents(make_docs(given), packing.default_tokenizer_path()).collect()
    sequences = {}
    for i, ids in want.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            piece = np.array(ids[at : at + r.length], "<u4")
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(piece.tobytes()))
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and bin(ends[-1]).count("1") == 1
    assert packing.pack_documents(make_docs([]), packing.default_tokenizer_path()).count() == 0
