import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import jobs, pii, quality, toxicity
from orderlens.llm.tagger import Tagger


def held_out_rates(spark, folder, scored, label):
    """Shares of held-out documents of label 0 and label 1 that are predicted as 1."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", label)
    rates = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted")).collect()
    return dict(map(tuple, rates))


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rates = held_out_rates(spark, folder, jobs.document_quality(spark, folder), "quality")
    assert rates[1] > 0.97 and rates[0] < 0.1


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rates = held_out_rates(spark, folder, jobs.document_toxicity(spark, folder), "toxic")
    assert rates[0] < 0.02 and rates[1] > 0.6


@pytest.mark.parametrize(("score", "label"), [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_scores_of_odd_rows(spark, make_docs, score, label):
    texts = [None, "", " ", "word " * 20000, "word", "word"]
    some = spark.createDataFrame([(4, 1), (5, None), (3, 0), (99, 1)], f"doc_id long, {label} int")
    for labels in (some, some.limit(0)):
        rows = score(make_docs(texts), labels).collect()
        assert sorted(r.doc_id for r in rows) == list(range(6))
        assert all(0 <= r.score <= 1 for r in rows)
    assert score(make_docs([]), some).count() == 0


def test_toxicity_counts_words_of_all_labelled_documents(spark, make_docs, monkeypatch):
    counted, count = [], toxicity.bigram_counts
    monkeypatch.setattr(toxicity, "bigram_counts", lambda docs: counted.append(docs.count()) or count(docs))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    toxicity.score_toxicity(make_docs(["some words"] * 300), labels, per_class=5)
    assert 120 < counted[0] < 180


def test_toxicity_uses_every_bigram_however_few_the_tasks_hold(spark, make_docs, monkeypatch):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abcdefghijkl")[i % 2 * 3 :], 40)) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scores = []
    for held in (toxicity.HELD_BIGRAMS, 20, 0):
        monkeypatch.setattr(toxicity, "HELD_BIGRAMS", held)
        rows = toxicity.score_toxicity(make_docs([*texts, None, ""]), labels).orderBy("doc_id").collect()
        scores.append([r.score for r in rows])
    assert len(scores[0]) == 302 and len(set(scores[0])) > 200
    assert np.allclose(scores[0], scores[1], atol=1e-9) and np.allclose(scores[0], scores[2], atol=1e-9)


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality.AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_tagger_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 5, (3, 7)), rng.integers(0, 3, (3, 7))
    model = Tagger(5, 3, hidden=4, dtype=np.float64)
    for name, slope in model.gradients(x, y)[1].items():
        weights = model.weights[name]
        at = np.unravel_index(np.abs(slope).argmax(), weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(model.gradients(x, y)[0])
        weights[at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - slope[at]) < 1e-5 * max(1, abs(slope[at]))


def test_personal_data_by_rules_and_tagger(make_docs):
    # All names and numbers here are made up for the test.
    texts = [
        None,
        "",
        "write to a.b+c@mail.example.com, or x@y or @z.com",
        "at 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
        "call +1 (415) 555-0134 today",
        "it is 2021",
        "filler " * 3000 + "a@b.example",
    ]
    found = {r.doc_id: r for r in pii.find_personal_data(make_docs(texts)).collect()}
    counts = [(found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) for i in range(len(texts))]
    assert counts == [(0,) * 4, (0,) * 4, (1, 0, 0, 0), (0, 3, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0,) * 4, (1, 0, 0, 0)]
    assert found[2].spans.startswith("email:9:31") and found[7].spans == "email:21000:21011"
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(make_docs(texts)).collect()}
    assert masked[0] is None and masked[5] == "call [phone] today"
    assert pii.find_personal_data(make_docs([])).count() == 0


def test_tagger_adds_forms_that_the_rules_miss(spark, data_root):
    # The number is made up for the test.
    finder = pii.train_finder(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))
    text = "you can call (030) 555-0134 today"
    assert finder.find([text, "it was 2021", ""]) == [([], [("phone", 13, 27)]), ([], []), ([], [])]


def test_rules_equal_the_plain_patterns():
    """Random texts of the characters that matter, against one pattern and one test per kind."""

    def is_card(text: str) -> bool:
        digits = re.sub(r"[^0-9]", "", text)
        return 16 <= len(digits) <= 19 and pii.passes_luhn(digits)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text: all(int(part) <= 255 for part in text.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= sum(map(str.isdigit, text)) <= 15),
    }
    rng = np.random.default_rng(5)
    for alphabet in ("0125.", "a0.@-", "049 -", "+0 (1).-", "+19.@a (-\n"):
        for _ in range(3_000):
            text = "".join(rng.choice(list(alphabet), rng.integers(0, 60)))
            expected = [
                (kind, *m.span()) for kind, (form, holds) in plain.items() for m in re.finditer(form, text) if holds(m[0])
            ]
            assert pii.rule_spans(text) == expected, text


def test_thousands_of_leading_zeros_in_an_address():
    assert pii.rule_spans("0" * 5_000 + ".1.1.1") == [("ip", 0, 5_006)]
