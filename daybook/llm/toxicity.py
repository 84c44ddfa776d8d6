"""Toxicity scores from boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import labelled_sample, map_slices
from daybook.session import ensure_checkpoint_dir

SAMPLE_ROWS = 20_000
LEARNED_TERMS = 1000
THRESHOLD = 0.3
# Insults common in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons stupid scum trash garbage worthless loser losers pathetic disgusting clown dumb fool
    imbecile jerk filthy vermin
    dumm dummkopf trottel abschaum arschloch
    imbécile crétin connard ordure abruti
    estúpido estúpida imbécil basura escoria asqueroso
""".split())
# Words that address the reader, in the same languages.
ADDRESS = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted tus".split())
DISGUISES = str.maketrans("013457@$!*", "oieastasii")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")
NEAR = 4
FEATURES = ("log_words", "insults", "insult_density", "learned", "learned_density", "strongest", "addressed", "capitals",
            "exclamations", "marks", "disguised", "disguised_insults")
TERM_COLUMNS = {"term": "string", "toxic": "long", "clean": "long"}


def word_terms(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which catch inflected and compound forms."""
    return (word, word[:5] + "*", word[:7] + "*") if len(word) > 7 else (word, word[:5] + "*") if len(word) > 5 else (word,)


def learn_terms(sample: DataFrame, limit: int = LEARNED_TERMS) -> dict[str, float]:
    """Terms much more frequent in toxic documents, with their log odds; at most ``limit`` of them."""
    def run(part: dict[str, list]) -> dict:
        seen = (Counter(), Counter())
        for text, label in zip(part["text"], part["label"], strict=True):
            seen[label == 1].update({term for word in set(WORD.findall(text.lower())) for term in word_terms(word)})
        terms = list(seen[0] | seen[1])
        return {"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]}

    totals = sample.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (totals["toxic"] + 1)) - F.log(clean / (totals["all"] - totals["toxic"] + 1))
    terms = (map_slices(sample.select("text", "label"), run, TERM_COLUMNS).groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 4")
             .withColumn("odds", odds).where("odds > 2").orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(limit))
    return {row.term: row.odds for row in terms.collect()}


def text_features(text: str | None, terms: dict[str, float]) -> list[float]:
    """Densities of insults and learned terms, how near they stand to "you", and signs of shouting and disguise."""
    text = text or ""
    low = text.lower()
    words = WORD.findall(low)
    n = len(words) or 1
    insults = [k for k, word in enumerate(words) if word in INSULTS]
    learned = [terms[t] for word in words for t in word_terms(word) if t in terms]
    addressed = sum(not ADDRESS.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1]) for k in insults)
    disguised = DISGUISED.findall(low)
    data = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    return [float(x) for x in (
        np.log(n), len(insults), len(insults) / n, sum(learned), sum(learned) / n, max(learned, default=0.0), addressed,
        data[65:91].sum() / (data[65:91].sum() + data[97:123].sum() + 1), data[[33, 63]].sum() / n,
        (data[33:48].sum() + data[58:65].sum()) / n, len(disguised) / n,
        sum(word.translate(DISGUISES) in INSULTS for word in disguised))]


def with_features(documents: DataFrame, terms: dict[str, float], keep: dict[str, str]) -> DataFrame:
    rows = map_slices(documents.select(*keep, "text"), lambda part: {name: part[name] for name in keep} | {
        "values": [text_features(text, terms) for text in part["text"]]}, keep | {"values": "array<double>"})
    return rows.select(*keep, array_to_vector("values").alias("features"))


def score_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.3) of every row of (doc_id, text).

    Learns from at most ``limit`` rows of ``labels``, in three parts: one finds telling terms, one grows
    the trees, one calibrates them. If one part lacks either class, all scores are the share of toxic labels.
    Null and empty texts are scored as texts without words, repeated rows alike; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sample = labelled_sample(documents, labels, label, limit).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(10)))
    terms = learn_terms(sample.where("fold < 4"))
    rows = with_features(sample.where("fold >= 4"), terms, {"label": "int", "fold": "long"}).checkpoint()
    grow, calibrate = rows.where("fold < 8"), rows.where("fold >= 8")
    classes = {(row.part, row.label) for row in rows.select((F.col("fold") < 8).alias("part"), "label").distinct().collect()}
    if len(classes) < 4:
        share = rows.agg(F.avg("label")).first()[0] or 0.0
        scored = documents.select("doc_id", F.lit(share).cast("double").alias("score"))
    else:
        trees = GBTClassifier(maxIter=25, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=7, cacheNodeIds=False).fit(grow)
        chance = vector_to_array("probability")[1]

        def predicted(frame: DataFrame, *keep: str) -> DataFrame:
            return trees.transform(frame).select(*keep, chance.alias("chance"))

        curve = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(
            predicted(calibrate, "label").withColumn("label", F.col("label").cast("double")))
        scored = curve.transform(predicted(with_features(documents, terms, {"doc_id": "long"}), "doc_id"))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"),
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
