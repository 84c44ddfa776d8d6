"""From raw documents to packed training sequences, in stages that can be run and inspected one by one.

Each stage takes the documents that the stage before kept and returns them with the same columns; the last
returns the pieces of the packed sequences. Stages are written as Parquet, so a lost executor or a stopped
run never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import drop_quoting_documents
from daybook.llm.language_id import keep_identified, learn_languages
from daybook.llm.packing import pack
from daybook.llm.signature_trees import group_similar
from daybook.llm.site_lines import drop_site_lines
from daybook.llm.texts import small_enough
from daybook.session import shared_dir
from daybook.sources.tables import read_table


TEXTS_AT_ONCE = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand at most 500 texts at once to Python, since texts can be long. A lower setting stays; else it holds for the session."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_SETTING, TEXTS_AT_ONCE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that fit none of the corpus's languages, and those without letters."""
    bound_batches(spark)
    return keep_identified(docs, learn_languages(docs))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many pages; ``n_chars`` follows the text."""
    bound_batches(spark)
    return drop_site_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are at least 80 % alike in five-word runs, keep the one with the smallest id.

    Ids may repeat or be missing: rows are told apart by a number of their own, stored with them because it
    could change when the input is read again. Different texts with the same id all stay; a document without
    an id is kept only if none of its group has one.
    """
    bound_batches(spark)
    folder = f"{shared_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = group_similar(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(small_enough(kept.checkpoint()), "__row", "left_semi").select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that quote a benchmark item; each row is judged by its own text, whatever its id."""
    bound_batches(spark)
    return drop_quoting_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, cut into sequences of 2048."""
    bound_batches(spark)
    return pack(docs, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("site_lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_quotes", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result stays in its own folder below the shared one."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
