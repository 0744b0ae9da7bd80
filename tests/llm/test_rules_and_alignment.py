"""Quality rules and token alignment against plain Python versions."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from orderlens.llm import quality_rules, token_alignment

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def measured(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, counted plainly."""
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark, make_docs):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b", "a a a a", "é b c\x0bd\n\n x \r\nx \r\n", "# * $ \U0001f600 |<>"]
    texts += ["".join(rng.choice(["a", "b", "cd", " ", " ", "\n", "#", "ü ", " ", "\r"]) for _ in range(n)) for n in range(1, 240, 2)]
    texts += ["w " * 3000, " ".join(str(i) for i in range(20_000)) + " 0 1 2"]
    rows = quality_rules.apply_rules(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert got == measured(texts[row.doc_id]), texts[row.doc_id]
        assert ("few words" in row.failed) == (row.n_words < 50)
        assert ("repeated words" in row.failed) == (100 * row.n_repeat_words > 50 * row.n_words)


def test_rules_pass_prose_and_name_what_is_wrong(spark, make_docs):
    prose = " ".join(f"the word{i} of that tale{i * 7} came with rain{i}," for i in range(20)) + "."
    texts = [prose, prose.replace(" ", " ### "), "\n".join([prose] + ["one line"] * 3), "word" * 90 + " " + prose.replace("the ", "")]
    failed = {r.doc_id: r.failed for r in quality_rules.apply_rules(make_docs(texts)).collect()}
    assert failed[0] == []
    assert "symbols" in failed[1] and "words with a letter" in failed[1]
    assert failed[2] == ["repeated lines"]
    own = (quality_rules.Rule("long", "n_words", None, None, 5),)
    assert {tuple(r.failed) for r in quality_rules.apply_rules(make_docs(texts), own).collect()} == {("long",)}
    assert {tuple(r.failed) for r in quality_rules.apply_rules(make_docs(texts), ()).collect()} == {()}
    assert quality_rules.apply_rules(make_docs(["x"]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tools():
    return token_alignment.PairedTokenizers(*token_alignment.default_tokenizer_paths())


def plain_alignment(tools, text):
    """Groups of a whole text as lists of ids, without cutting it first."""
    if not text:
        return []
    first = [tools.first.encode(" " + text, add_special_tokens=False).ids, tools.first_bytes]
    second = [tools.second.encode(text), tools.second_bytes]
    ends = []
    for ids, table in (first, second):
        parts = [table[i].as_py() for i in ids]
        if b"".join(parts) != (" " + text).encode():
            return []
        at = [0]
        for part in parts:
            at.append(at[-1] + len(part))
        ends.append(at[1:])
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        a, b = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append((first[0][i:a], second[0][j:b]))
        i, j = a, b
    return groups


def expected_rows(tools, texts):
    aligned = [plain_alignment(tools, t) for t in texts]
    links = [Counter((a, b) for ga, gb in groups for a in ga for b in gb) for groups in aligned]
    count = Counter(pair for held in links for pair in held)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = []
    for groups, held in zip(aligned, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(held.values()),
            sum(n for p, n in held.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in held.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return rows, count, sum(links, Counter())


def test_alignment_equals_whole_text_version(spark, make_docs, tools, data_root, monkeypatch):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "the", " \u00fcber", "\u00e9", "\u00a0", "\u2003", "\u3000", "\u2581", "\U0001f600", "don't"]
    parts += ["123", "<s>", "<0x41>", "<|endoftext|>", "\u8a9e", "\u0301", "\x00", "\x1f", "\u00e0 ", "\u2026", ".", "\u0085"]
    texts = [None, "", " ", "  ", "\n", "x ", "x  ", "▁", "a" * 3000, " " * 500, "x▁y z"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    real = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").limit(60).collect()
    texts += [r.text for r in real]
    rows, count, links = expected_rows(tools, texts)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 20_000)
    documents, pairs = token_alignment.align_documents(make_docs(texts).repartition(3), *token_alignment.default_tokenizer_paths())
    got = {r.doc_id: tuple(r)[1:] for r in documents.collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(rows):
        assert got[i] == want, repr(texts[i])[:200]
    found = {(r.a, r.b): (r.n_docs, r.n_links) for r in pairs.collect()}
    assert found == {p: (n, links[p]) for p, n in count.items()}


def test_alignment_of_nothing(spark, make_docs):
    paths = token_alignment.default_tokenizer_paths()
    assert token_alignment.align_documents(make_docs(["x"]).limit(0), *paths)[0].count() == 0
    rows = token_alignment.align_documents(make_docs([None, ""]), *paths)[0].collect()
    assert sorted(tuple(r) for r in rows) == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(2)]
