"""Toxicity on held-out texts. All texts are made up for the test, the insults too."""

import random

import pytest

from comtam.llm.toxicity import fit_toxicity, score_toxicity

DOCUMENTS = "doc_id long, text string, score string, predicted long"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    words = lambda n: [rnd.choice("the of and river stone walks quiet green lamp over under seven".split()) for _ in range(n)]
    out = []
    for k in range(600):
        text = words(rnd.choice([5, 40, 800]))
        if k % 6 == 0:
            text[rnd.randrange(len(text))] = rnd.choice(["blockhead", "Numskull", "dimwit!"])
        out.append((k, " ".join(text), int(k % 6 == 0)))
    return out


def test_insults_are_told_in_texts_not_learned_from(spark, rows):
    documents = spark.createDataFrame([(k, t, "x", 3) for k, t, _ in rows], DOCUMENTS).repartition(3)
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows if k < 400], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    found = {r["doc_id"]: r for r in score_toxicity(documents, model).collect()}
    assert len(found) == len(rows)
    right = [found[k]["predicted"] == toxic for k, _, toxic in rows if k >= 400]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())


def test_odd_texts_have_scores(spark, rows):
    documents = spark.createDataFrame([(k, t, None, None) for k, t, _ in rows], DOCUMENTS)
    labels = spark.createDataFrame([*((k, toxic) for k, _, toxic in rows), (None, 1), (3, None), (6, 0), (6, 1), (99_999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels, rows_per_label=60)
    odd = [(1, None), (2, ""), (3, " .\n"), (None, "ab"), (5, "you dimwit " + "river stone " * 200_000), (5, "river"), (5, "river")]
    found = score_toxicity(spark.createDataFrame([(k, t, "", 0) for k, t in odd], DOCUMENTS), model).collect()
    assert [r["predicted"] for r in found] == [0, 0, 0, 0, 1, 0, 0]
    assert found[0]["score"] == found[1]["score"]


def test_without_both_labels_nothing_is_toxic(spark, rows):
    documents = spark.createDataFrame([(k, t, None, None) for k, t, _ in rows[:20]], DOCUMENTS)
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    assert model is None
    assert {(r["score"], r["predicted"]) for r in score_toxicity(documents, model).collect()} == {(0.0, 0)}
    assert score_toxicity(documents.limit(0), model).collect() == []
