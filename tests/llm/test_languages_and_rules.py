"""Character models, language identification and the quality rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import char_models, language_id, perplexity
from daybook.llm.texts import split_words

# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": "ka to mi ra su ne".split(), "bb": "blor dest quim fund grop".split(), "cc": "éla ouié çon aux rei".split()}


def invent(language: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    rows = [(k, invent(lang, rng.randint(30, 80), rng), lang) for k, lang in enumerate(sorted(SYLLABLES) * 40)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.mark.parametrize("modified", [False, True])
def test_probabilities_of_a_context_add_up(corpus, modified):
    counts = char_models.count_grams(corpus[1].selectExpr("lang AS language", "text"), letters_only=True)
    model = char_models.fit(counts, modified)
    for text in ("ka t", "ux", "zzzz", "blo"):
        context = int(char_models.gram_keys(text, letters_only=True)[len(text) - 1]) & ((1 << 18) - 1)
        grams = (context << 6) | np.arange(64)
        assert np.allclose(np.exp(model.score(grams)).sum(axis=0), 1, atol=1e-4)


def test_counts_match_a_plain_count(corpus):
    rows, frame = corpus
    counted = char_models.count_grams(frame.selectExpr("lang AS language", "text"), letters_only=True).collect()
    plain: dict = {}
    for _, text, lang in rows:
        padded = "   " + text.lower() + " "
        for k in range(3, len(padded)):
            plain[lang, padded[k - 3:k + 1]] = plain.get((lang, padded[k - 3:k + 1]), 0) + 1
    assert sum(row.n for row in counted) == sum(plain.values())
    key = int(char_models.gram_keys("kato", letters_only=True)[3])
    assert [row.n for row in counted if (row.language, row.gram) == ("aa", key)] == [plain["aa", "kato"]]


def test_languages_of_unseen_texts(spark, corpus):
    model = language_id.learn_languages(corpus[1])
    rng = random.Random(6)
    for lang in SYLLABLES:
        found, score, accepted, _ = language_id.identify(invent(lang, 30, rng), model)
        assert (found, accepted) == (lang, True) and score > 0.9
    assert not language_id.identify("xzqj wvvx jjqz pxwz zzxq vwxj qqzw xjvz", model)[2]
    assert language_id.identify("123 ... 456", model)[0] == language_id.identify(None, model)[0] == "und"
    kept = language_id.keep_identified(spark.createDataFrame([("7 7", 1), ("katomi rasu", 2)], "text string, other int"), model)
    assert [row.other for row in kept.collect()] == [2]


def test_text_counts_match_plain_versions():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choices(["a ", "b ", "c", "\n", "# ", "é\t", "|", " ", "a b c a b c a b "], k=rng.randint(0, 60)))
        words, lines = [w.decode() for w in split_words(text)], text.split("\n")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        written = [line for line in lines if split_words(line)]
        assert perplexity.text_counts(text) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                                                sum(line in written[:k] for k, line in enumerate(written)), len(repeated))


def test_bands_reject_text_unlike_its_language(spark, corpus):
    rng = random.Random(8)
    odd = [(900, " ".join("".join(rng.choices("xzqjwv", k=6)) for _ in range(60)), "aa"), (901, "ka to", "aa")]
    frame = corpus[1].union(spark.createDataFrame(odd, corpus[1].schema))
    kept = {row.doc_id: row.kept for row in perplexity.apply_quality_rules(frame).collect()}
    assert not kept[900] and not kept[901]
    assert sum(kept.values()) >= 0.97 * len(corpus[0])


def test_rows_of_loose_words_are_rejected_and_clean_texts_kept(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    loose = (F.col("quality") == 0) & (F.size(F.split("text", r" \| ")) > 5)
    judged = (perplexity.apply_quality_rules(docs).where("language = 'en' AND NOT base_failed").select("doc_id", "kept")
              .join(docs, "doc_id").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id"))
    rejected = (~F.col("kept")).cast("int")
    junk, clean = judged.agg(F.avg(F.when(loose, rejected)), F.avg(F.when(F.col("quality") == 1, rejected))).first()
    assert junk > 0.8 and clean < 0.01
