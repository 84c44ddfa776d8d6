"""The learned scores: their parts against plain versions, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from daybook.llm import quality_gam, toxicity


def test_shallow_tree_finds_the_best_cuts():
    rng = np.random.default_rng(1)
    slope, curve = rng.normal(size=(5, 4)), rng.random((5, 4))
    values, gain = quality_gam.shallow_tree(slope, curve)
    best = max(sum(slope[a, b].sum() ** 2 / (curve[a, b].sum() + 1) for a in (slice(0, i), slice(i, 5)) for b in (slice(0, j), slice(j, 4)))
               for i in range(1, 6) for j in range(1, 5))
    assert np.isclose(gain, best) and values.shape == slope.shape


def test_interactions_are_learned():
    rng = np.random.default_rng(2)
    values = rng.random((4000, len(quality_gam.FEATURES)))
    labels = ((values[:, 2] > 0.5) ^ (values[:, 5] > 0.5)).astype(float)
    model = quality_gam.fit_additive(values[:3000], labels[:3000])
    assert (2, 5) in model.pairs
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: shouting with symbols is of low quality, and insults are toxic."""
    rng = random.Random(3)
    documents, labels = [], []
    for k in range(600):
        words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 60))]
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            for word in rng.choices(["idiot", "moron", "stupid", "zargolian", "zargolium"], k=3):
                words.insert(rng.randrange(len(words)), word)
        documents.append((k, " ".join(w.upper() + "##" if bad else w for w in words)))
        labels.append((k, int(not bad), int(toxic)))
    return (spark.createDataFrame(documents, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels)


def test_quality_of_unseen_documents(corpus):
    documents, labels, truth = corpus
    model = quality_gam.learn_quality(documents, labels.where("doc_id % 4 <> 2"))
    found = {row.doc_id: row for row in quality_gam.score_quality(documents, model).collect()}
    assert all(0 <= row.score <= 1 for row in found.values())
    assert np.mean([found[k].predicted == quality for k, quality, _ in truth if k % 4 == 2]) > 0.97


def test_toxicity_features_equal_a_plain_count():
    # Made-up words: each token with the words it holds and whether it is disguised, or a disguised insult.
    tokens = {"river": (["river"], 0, 0), "YOU": (["you"], 0, 0), "dich,": (["dich"], 0, 0), "Fool!": (["fool"], 0, 0),
              "idiots?!": (["idiots"], 0, 0), "id1ot": (["id", "ot"], 1, 1), "h0use": (["h", "use"], 1, 0), "42": ([], 0, 0),
              "zargolian": (["zargolian"], 0, 0), "Vex;": (["vex"], 0, 0), "größe": (["größe"], 0, 0), "--": ([], 0, 0)}
    terms = {"zargo*": 2.5, "zargoli*": 3.0, "vex": 4.0, "river*": 9.0}
    rng = random.Random(3)
    for size in [0, 1, 2, *range(3, 60)]:
        chosen = rng.choices(list(tokens), k=size)
        text = " ".join(chosen)
        words = [word for token in chosen for word in tokens[token][0]]
        n = max(1, len(words))
        insults = [k for k, word in enumerate(words) if word in ("fool", "idiots")]
        learned = [odds for word in words for term, odds in terms.items()
                   if word == term or (term[-1] == "*" and word.startswith(term[:-1]) and word != term[:-1])]
        near = sum(any(words[j] in ("you", "dich") and abs(j - k) <= 4 for j in range(len(words))) for k in insults)
        upper, lower = (sum(first <= c <= last for c in text) for first, last in ("AZ", "az"))
        expected = [np.log(n), len(insults), len(insults) / n, sum(learned), sum(learned) / n, max(learned, default=0), near,
                    upper / (upper + lower + 1), sum(c in "!?" for c in text) / n, sum(c in "!?,;-" for c in text) / n,
                    sum(tokens[token][1] for token in chosen) / n, sum(tokens[token][2] for token in chosen)]
        assert np.allclose(toxicity.text_features(text, terms), expected), text
    assert toxicity.text_features(None, terms) == toxicity.text_features("", terms) == [0.0] * len(toxicity.FEATURES)


def test_toxicity_of_unseen_documents(corpus):
    documents, labels, truth = corpus
    found = {row.doc_id: row for row in toxicity.score_toxicity(documents, labels.where("doc_id % 4 <> 2")).collect()}
    assert all(0 <= row.score <= 1 for row in found.values())
    assert np.mean([found[k].predicted == toxic for k, _, toxic in truth if k % 4 == 2]) > 0.95
