"""Language identification with one character model per language.

A text goes to the language whose interpolated Kneser-Ney model needs the fewest nats per character.
It is rejected where even that model finds it odd. The limit is calibrated from the counts: half-way
between what the model needs for its own language and for the nearest other one, plus the sampling
error of a text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.char_models import CharModel, count_grams, fit, gram_keys
from daybook.llm.texts import SLICE_ROWS, map_slices

UNDETERMINED = "und"
SAMPLING_ERRORS = 3.0
COLUMNS = {"doc_id": "long", "lang_pred": "string", "score": "double", "accepted": "boolean", "entropy": "double"}


def learn_languages(documents: DataFrame) -> CharModel | None:
    """Fit from every row of (text, lang) that has both; a corpus without any gives no model."""
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL")
    return fit(count_grams(known.select(F.col("lang").alias("language"), "text"), letters_only=True), modified=False)


def identify(text: str | None, model: CharModel | None) -> tuple[str, float, bool, float | None]:
    """Language, certainty from 0 to 1, whether the text fits that language, and its nats per character."""
    grams = gram_keys(text, letters_only=True) if text and model else np.empty(0, np.int32)
    if not len(grams):
        return UNDETERMINED, 0.0, False, None
    entropy = -model.score(grams).mean(axis=0, dtype=np.float64)
    best = int(np.argmin(entropy))
    certainty = 1 / np.exp((entropy[best] - entropy) * np.sqrt(len(grams))).sum()
    limit = (model.own_entropy[best] + max(model.nearest_foreign[best], model.own_entropy[best])) / 2
    slack = SAMPLING_ERRORS * model.own_spread[best] / np.sqrt(len(grams))
    return model.languages[best], float(certainty), bool(entropy[best] <= limit + slack), float(entropy[best])


def predict_languages(documents: DataFrame, model: CharModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, accepted and entropy.

    A null text, or one without letters, is ``und`` with score 0 and not accepted. Repeated rows give
    repeated results, other columns are ignored, and ties go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(part: dict[str, list]) -> dict:
        found = [identify(text, shared.value) for text in part["text"]]
        return {"doc_id": part["doc_id"]} | {
            name: [row[k] for row in found] for k, name in enumerate(("lang_pred", "score", "accepted", "entropy"))}

    return map_slices(documents.select("doc_id", "text"), run, COLUMNS)


def keep_identified(documents: DataFrame, model: CharModel | None) -> DataFrame:
    """The rows, all columns unchanged, whose text is accepted as one of the model's languages."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = part.column(part.schema.get_field_index("text")).to_pylist()
                yield part.filter(pa.array([identify(text, shared.value)[2] for text in texts], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
