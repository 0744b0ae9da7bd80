import random
import re

import duckdb
import pytest

from orderlens.llm import exact_dedup, line_dedup, ngram_join


def test_exact_duplicates_equal_sql(make_docs):
    docs = make_docs([None, "", " ", "a  b", "a\tb", "a b", "A b", "x" * 9000 + " y", "x" * 9000 + "\ny", " a b"] * 2)
    database = duckdb.connect()
    database.register("documents", docs.select("doc_id", "text").toPandas())
    want = database.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    got = exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.drop_duplicates(docs).count() == 6
    assert exact_dedup.mark_duplicates(make_docs([])).count() == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(sets, percent):
    """Smallest index that links lead to, by comparing all pairs."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(make_docs, n, percent):
    rng = random.Random(n)
    texts = [None, "", " \n ", "one", "One", "one two", "é É", "É É"]
    for size in [5, 9, 12, 14, 16, 17, 18, 20, 40, 120, 400]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in [0, 0, 1, 1, 2, 3, size // 25, size // 18]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy[rng.randint(0, edits) :]))
    sets = [shingles(t, n) for t in texts]
    got = {r.doc_id: r for r in ngram_join.similar_documents(make_docs(texts), n, percent).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == components(sets, percent)


def test_texts_with_much_appended_equal_all_pairs(make_docs):
    """The sizes of two similar sets differ as much as the threshold allows."""
    texts = []
    for size in [33, 40, 57, 69, 83, 100, 121, 146, 300]:
        for more in [0, size * 23 // 100, size // 4 + 2]:
            texts.append(" ".join(f"w{size}-{i}" for i in range(size + 4 + more)))
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(make_docs(texts), 5, 80).collect()}
    want = components([shingles(t, 5) for t in texts], 80)
    assert [got[i] for i in range(len(texts))] == want


def test_loosely_similar_texts_of_one_origin(make_docs):
    """Copies edited in several places: some pairs are similar, most are just too different."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(140)]
    texts = []
    for i in range(60):
        copy = list(base)
        for k in range(rng.randint(2, 4)):
            copy[rng.randrange(140)] = f"x{i}-{k}"
        texts.append(" ".join(copy))
    texts += texts[:3]
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(make_docs(texts), 4, 85).collect()}
    want = components([shingles(t, 4) for t in texts], 85)
    assert [got[i] for i in range(len(texts))] == want
    assert 1 < len(set(want)) < 60


def test_no_documents_no_components(make_docs):
    assert ngram_join.similar_documents(make_docs([])).count() == 0


def test_repeated_lines_equal_all_pairs(make_docs):
    rng = random.Random(3)
    lines = ["", "  ", "a", "A", "b a", "a b"]
    for _ in range(12):
        base = [f"w{rng.randrange(40)}" for _ in range(rng.randint(3, 14))]
        lines += [" ".join(base), " ".join(base[1:]), " ".join([*base, "more"]), " ".join(reversed(base))]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)] + [None, ""]
    placed = [(i, k, set(line.lower().split())) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n"))]
    placed = [x for x in placed if x[2]]
    want = {
        (i, k)
        for at, (i, k, a) in enumerate(placed)
        if any(100 * len(a & b) >= 80 * len(a | b) for _, _, b in placed[:at])
    }
    docs = make_docs(texts)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    clean = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert sum(r.n_dropped for r in clean.values()) == len(want)
    assert clean[len(texts) - 2].text is None and clean[len(texts) - 1].text == ""
    assert line_dedup.drop_repeated_lines(make_docs([])).count() == 0
