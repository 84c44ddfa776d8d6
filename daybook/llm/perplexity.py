"""Quality rules: word and repetition rules, then perplexity bands for each language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.char_models import count_grams, fit, gram_keys
from daybook.llm.texts import covered, hash_all, map_slices, small_enough, split_words, window_hashes
from daybook.session import ensure_checkpoint_dir

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
FENCE = 2.0
SAMPLING_ERRORS = 1.0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COLUMNS = {"doc_id": "long", **dict.fromkeys(COUNTS, "long"), "language": "string", "log_perplexity": "double",
           "tolerance": "double"}


def repeated_words(word_hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text, the first included."""
    hashes = window_hashes(word_hashes, window)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    starts = order[np.r_[same, False] | np.r_[False, same]]
    return int(covered(starts, window, len(word_hashes)).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = split_words(text)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text or "") - (len(data) - len(data.translate(None, SPACE))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(hash_all(words)))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Judge every document of (doc_id, text, lang).

    A modified Kneser-Ney model of characters is counted per language over all documents. A text is
    kept if it has 20 words or more, at most 30 % of them in repeated runs, and a log perplexity within
    its language's band: the quartiles of the documents that pass the first rules, widened by twice
    their distance and the sampling error of a text of that length. Documents without a language form a group of their own. A null or empty text
    has no words and fails; repeated rows are judged alike; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text", "lang")
    known = documents.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("")).alias("language"), "text")
    shared = documents.sparkSession.sparkContext.broadcast(fit(count_grams(known, letters_only=False), modified=True))

    def run(part: dict[str, list]) -> dict:
        model = shared.value
        out: dict[str, list] = {name: [] for name in COLUMNS}
        for doc_id, text, lang in zip(part["doc_id"], part["text"], part["lang"], strict=True):
            language, entropy, tolerance = lang or "", None, None
            if text:
                grams = gram_keys(text, letters_only=False)
                if len(grams):
                    at = model.languages.index(language)
                    entropy = -float(model.score(grams)[:, at].mean(dtype=np.float64))
                    tolerance = float(SAMPLING_ERRORS * model.own_spread[at] / np.sqrt(len(grams)))
            row = (doc_id, *text_counts(text), language, entropy, tolerance)
            for name, value in zip(COLUMNS, row, strict=True):
                out[name].append(value)
        return out

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # The figures of a document are few; keeping them saves reading the texts again for the bands.
    judged = map_slices(documents, run, COLUMNS).withColumn("base_failed", failed).checkpoint()
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = (judged.where("NOT base_failed").groupBy("language").agg(quartiles.alias("q"))
             .select("language", (F.col("q")[0] - FENCE * (F.col("q")[1] - F.col("q")[0])).alias("lowest"),
                     (F.col("q")[1] + FENCE * (F.col("q")[1] - F.col("q")[0])).alias("highest")))
    inside = F.col("log_perplexity").between(F.col("lowest") - F.col("tolerance"), F.col("highest") + F.col("tolerance"))
    return (judged.join(small_enough(bands), "language", "left")
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
                    "language", "log_perplexity", "tolerance", "lowest", "highest"))
