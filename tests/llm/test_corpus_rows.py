"""Every corpus job on awkward rows: nulls, blanks, repeated rows, very long texts, empty tables, clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import (
    decontamination,
    hilbert_shards,
    language_id,
    packing,
    perplexity,
    quality_gam,
    recompression,
    signature_trees,
    site_lines,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up rows for the tests.
ROWS = [
    (1, "the river runs past the old mill and on to the sea\nmenu", "en", "a", 50),
    (2, None, "en", "a", None),
    (3, "", None, None, 0),
    (4, " \n\t\r\n ", "en", None, 6),
    (5, "word " * 30_000, "en", "b", 150_000),
    (6, "12345 !!! ###", None, "b", 13),
    (7, "Größe – naïve café 東京 \U0001f600 \u0000 end", "de", "a", 30),
    (1, "the river runs past the old mill and on to the sea\nmenu", "en", "a", 50),
    (None, "a row without an id that still has words", "en", "a", 40),
]
CLASHES = ("area", "bucket", "features", "host", "keys", "label", "language", "line", "n", "pack", "part", "place", "rank",
           "rows", "score", "size", "values")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({name: F.lit("x") for name in CLASHES})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, None, None), (5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "the river runs past the old mill"), (2, None), (3, ""), (None, "short")], "item_id long, text string")


def jobs(labels, benchmark):
    return {
        "languages": lambda d: language_id.predict_languages(d, language_id.learn_languages(d)),
        "rules": perplexity.apply_quality_rules,
        "site_lines": site_lines.drop_site_lines,
        "shards": hilbert_shards.shard_documents,
        "quality": lambda d: quality_gam.score_quality(d, quality_gam.learn_quality(d, labels)),
        "toxicity": lambda d: toxicity.score_toxicity(d, labels),
        "similar": signature_trees.group_similar,
        "repeats": recompression.remove_repeats,
    }


@pytest.mark.parametrize("name", ["languages", "rules", "site_lines", "shards", "quality", "toxicity", "similar", "repeats"])
def test_one_result_per_row(name, documents, labels, benchmark):
    job = jobs(labels, benchmark)[name]
    found = sorted((row.doc_id for row in job(documents).collect()), key=str)
    assert found == sorted((row[0] for row in ROWS), key=str)
    assert job(documents.limit(0)).count() == 0


def test_awkward_rows_in_packing_and_quotes(documents, benchmark):
    assert packing.pack(documents).agg(F.sum(F.when(F.col("start") == 0, 1))).first()[0] == len(ROWS)
    assert packing.pack(documents.limit(0)).count() == 0
    quotes = decontamination.find_quoted_items(documents, benchmark)
    assert [(row.doc_id, row.item_id) for row in quotes.collect()] == [(1, 1), (1, 1)]
    assert decontamination.find_quoted_items(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_quoting_rows_go_whatever_their_id(spark, block_chars):
    items = [(k, " ".join(f"{name}{n}" for n in range(12))) for k, name in enumerate(("river", "stone", "cloud"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(None, f"so it says: {items[0][1]} and more"), (3, f"{items[2][1]}"), (3, "an innocent row of the same id"),
            (None, "an innocent row without an id"), (4, None), (5, ""), (6, f"as {items[1][1].upper()} has it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(1.5))
    kept = decontamination.drop_quoting_documents(docs, benchmark, block_chars)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(((*rows[k], 1.5) for k in (2, 3, 4, 5)), key=str)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_on_awkward_and_empty_tables(spark, documents, name, stage):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found, none = stage(spark, documents, base), stage(spark, documents.limit(0), base)
    assert none.count() == 0
    if name == "packing":
        assert found.agg(F.sum(F.when(F.col("start") == 0, 1))).first()[0] == len(ROWS)
    else:
        assert found.columns == none.columns == documents.columns
        assert 0 < found.count() <= len(ROWS)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").where("doc_id < 60")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == columns, name
        assert 0.7 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == before


def test_one_of_similar_stays_where_ids_repeat_or_are_missing(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(None, one), (5, one), (5, one), (2, one + " end"), (2, one + " end"), (7, two), (7, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(row.doc_id, row.text) for row in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, one + " end"), (7, two), (7, three), (None, four)], key=str)
