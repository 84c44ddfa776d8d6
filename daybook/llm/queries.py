"""The corpus jobs over stored tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import find_quoted_items
from daybook.llm.hilbert_shards import shard_documents
from daybook.llm.language_id import learn_languages, predict_languages
from daybook.llm.packing import pack
from daybook.llm.perplexity import apply_quality_rules
from daybook.llm.quality_gam import learn_quality, score_quality
from daybook.llm.recompression import remove_repeats
from daybook.llm.signature_trees import group_similar
from daybook.llm.site_lines import drop_site_lines
from daybook.llm.source_audit import audit_sources
from daybook.llm.texts import remainder_of
from daybook.llm.toxicity import score_toxicity
from daybook.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from daybook.sources.tables import read_table

LABEL_FOLDS, HELD_OUT_LABELS = 4, 2
LANGUAGE_FOLDS, HELD_OUT_LANGUAGES = 5, 0
SITE_RULES = (Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW), Rule("example.com", "/de/", BLOCK), Rule("org", "/fr/", ALLOW))


def held_out(folds: int, fold: int) -> Column:
    """Rows never learned from; a row without an id is in no fold."""
    return F.coalesce(remainder_of("doc_id", folds) == fold, F.lit(False))


def quoted_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Every place where a document quotes a benchmark item."""
    return find_quoted_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return pack(read_table(spark, base, "documents"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word counts and the verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 90 % alike."""
    return group_similar(read_table(spark, base, "documents"), size=3, percent=90)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A calibrated toxicity score for every document."""
    labels = read_table(spark, base, "labels").where(~held_out(LABEL_FOLDS, HELD_OUT_LABELS))
    return (score_toxicity(read_table(spark, base, "documents"), labels)
            .select("doc_id", held_out(LABEL_FOLDS, HELD_OUT_LABELS).alias("held_out"), "score", "predicted"))


def documents_without_site_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that its source repeats on many different pages."""
    return (drop_site_lines(read_table(spark, base, "documents"))
            .select("doc_id", "source", "lines_total", "lines_dropped", "text"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Digest of every document after passages of 20 words that stand earlier are taken out."""
    return remove_repeats(read_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in 16 shards that follow source, language and size."""
    return shard_documents(read_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document."""
    documents = read_table(spark, base, "documents")
    model = learn_quality(documents, read_table(spark, base, "labels").where(~held_out(LABEL_FOLDS, HELD_OUT_LABELS)))
    return (score_quality(documents, model)
            .select("doc_id", held_out(LABEL_FOLDS, HELD_OUT_LABELS).alias("held_out"), "score", "predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_table(spark, base, "documents")
    model = learn_languages(documents.where(~held_out(LANGUAGE_FOLDS, HELD_OUT_LANGUAGES)))
    return (predict_languages(documents, model)
            .select("doc_id", held_out(LANGUAGE_FOLDS, HELD_OUT_LANGUAGES).alias("held_out"), "lang_pred", "score", "accepted"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by how it reads."""
    return (filter_urls(read_table(spark, base, "pages").select("page_id", "url"), SITE_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def source_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """How far each language's sources lie apart in their words, and the words that set each one off."""
    return audit_sources(read_table(spark, base, "documents"))
