"""Interpolated Kneser-Ney models over characters, counted by Spark and kept in sorted arrays.

Characters fall into 64 classes, so a run of four has one of 64**4 keys: whatever the size of the
corpus, a model holds at most that many entries per order. That bound is what allows a model to be
sent to every task. Several groups (languages) share one set of keys; each has its own column of
log probabilities, so one search serves them all.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import schema_ddl, slices, to_batch

ORDER = 4
BITS = 6
CLASSES = 1 << BITS
CAPITAL, DIGIT, MARK, SYMBOL = 27, 28, 29, 30
FLUSH_KEYS = 4_000_000
COUNT_COLUMNS = {"language": "string", "gram": "long", "n": "long"}


@cache
def letter_classes() -> np.ndarray:
    """Class of each code point: 0 for what is no letter, a-z alone, other letters shared out over the rest."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


@cache
def text_classes() -> np.ndarray:
    """As ``letter_classes``, but capitals, digits, sentence marks and other symbols have classes of their own."""
    table = letter_classes().copy()
    table[table > 26] = 32 + table[table > 26] % 32
    for code in range(0x3000):
        kind = unicodedata.category(chr(code))
        if kind == "Lu":
            table[code] = CAPITAL
        elif kind[0] == "N":
            table[code] = DIGIT
        elif chr(code) in ".,;:'\"-?()":
            table[code] = MARK
        elif kind[0] in "PS":
            table[code] = SYMBOL
    return table


def gram_keys(text: str, letters_only: bool, order: int = ORDER) -> np.ndarray:
    """For each character, and the end, the key of it and the ``order - 1`` before.

    Gaps between words count once, and so do runs of digits, of marks and of symbols where those are told apart.
    """
    table = letter_classes() if letters_only else text_classes()
    codes = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    padded = np.zeros(len(codes) + 2, np.int32)
    padded[1:-1] = codes
    merges = padded[1:] == 0 if letters_only else (padded[1:] == 0) | ((padded[1:] >= DIGIT) & (padded[1:] <= SYMBOL))
    inner = padded[1:][(padded[1:] != padded[:-1]) | ~merges]
    line = np.concatenate([np.zeros(order - 1, np.int32), inner])
    keys = np.zeros(len(inner), np.int32)
    for k in range(order):
        keys = (keys << BITS) | line[k:k + len(inner)]
    return keys


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def count_grams(documents: DataFrame, letters_only: bool) -> DataFrame:
    """Occurrences of every character run per language over all rows of (language, text); null texts have none."""
    def run(batches) -> Iterator:
        waiting: dict[str, list[np.ndarray]] = {}
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        size = 0

        def settle() -> None:
            for language, arrays in waiting.items():
                found = np.unique(np.concatenate(arrays), return_counts=True)
                totals[language] = _merged([totals[language], found]) if language in totals else found
            waiting.clear()

        for part in slices(batches):
            for language, text in zip(part["language"], part["text"], strict=True):
                if text:
                    keys = gram_keys(text, letters_only)
                    waiting.setdefault(language, []).append(keys)
                    size += len(keys)
            if size > FLUSH_KEYS:
                settle()
                size = 0
        settle()
        for language, (keys, counts) in totals.items():
            yield to_batch({"language": [language] * len(keys), "gram": keys, "n": counts}, COUNT_COLUMNS)

    counted = documents.select("language", "text").mapInArrow(run, schema_ddl(COUNT_COLUMNS))
    return counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))


@dataclass
class CharModel:
    """Log probabilities for each order (index 0: single characters) and back-off weights, a column per language."""

    languages: list[str]
    keys: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_weights: list[np.ndarray]
    own_entropy: np.ndarray
    own_spread: np.ndarray
    nearest_foreign: np.ndarray

    def score(self, grams: np.ndarray, order: int | None = None) -> np.ndarray:
        """Log probability of the last character of each run, one column per language."""
        order = len(self.keys) if order is None else order
        if order == 0:
            return np.full((len(grams), len(self.languages)), -np.log(CLASSES), np.float32)
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.log_probs[order - 1][at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            rest = grams[missing]
            lower = self.score(rest & ((1 << (BITS * (order - 1))) - 1), order - 1)
            contexts, history = self.contexts[order - 1], rest >> BITS
            at = np.minimum(np.searchsorted(contexts, history), len(contexts) - 1)
            known = (contexts[at] == history)[:, None]
            out[missing] = lower + np.where(known, self.log_weights[order - 1][at], np.float32(0))
        return out


def _discounts(counts: np.ndarray, modified: bool) -> np.ndarray:
    """What is taken off a count of 1, 2, and 3 or more; all alike unless ``modified``."""
    n1, n2, n3, n4 = (float(np.sum(counts == k)) for k in (1, 2, 3, 4))
    if not n1 or not n2:
        return np.array([0.0, 0.5, 0.5, 0.5])
    base = n1 / (n1 + 2 * n2)
    if not modified:
        return np.array([0.0, base, base, base])
    three = 3 - 4 * base * n4 / n3 if n3 else 2 - 3 * base * n3 / n2
    return np.array([0.0, *np.clip([1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, three], 0.05, [0.95, 1.9, 2.9])])


def fit(counts: DataFrame, modified: bool, order: int = ORDER) -> CharModel | None:
    """Estimate a model from the counts of all languages; none if the corpus holds no text.

    The table of counts comes to the driver. It has at most 64**4 rows per language.
    """
    table = counts.toPandas()
    if table.empty:
        return None
    languages = sorted(table["language"].unique())
    column = table["language"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    grams, values = table["gram"].to_numpy(np.int32), table["n"].to_numpy(np.float64)
    # A shorter run is counted by the number of different characters seen before it.
    level = {order: [(grams[column == k], values[column == k]) for k in range(len(languages))]}
    for n in range(order - 1, 0, -1):
        shorter = [np.unique(keys & ((1 << (BITS * n)) - 1), return_counts=True) for keys, _ in level[n + 1]]
        level[n] = [(keys, found.astype(np.float64)) for keys, found in shorter]

    all_keys, all_probs, all_contexts, all_weights = [], [], [], []
    for n in range(1, order + 1):
        keys = np.unique(np.concatenate([k for k, _ in level[n]]))
        contexts = np.unique(keys >> BITS)
        probs, weights = np.zeros((len(keys), len(languages))), np.ones((len(contexts), len(languages)))
        for k, (own, found) in enumerate(level[n]):
            discount = _discounts(found, modified)[np.minimum(found, 3).astype(int)]
            where = np.searchsorted(contexts, own >> BITS)
            total = np.bincount(where, found, len(contexts))
            left = np.bincount(where, discount, len(contexts))
            weights[total > 0, k] = left[total > 0] / total[total > 0]
            probs[np.searchsorted(keys, own), k] = (found - discount) / total[where]
        lower = (all_probs[-1][np.searchsorted(all_keys[-1], keys & ((1 << (BITS * (n - 1))) - 1))] if n > 1
                 else np.full((len(keys), len(languages)), 1 / CLASSES))
        probs += weights[np.searchsorted(contexts, keys >> BITS)] * lower
        all_keys.append(keys)
        all_probs.append(probs)
        all_contexts.append(contexts)
        all_weights.append(weights)

    logs = np.log(all_probs[-1])
    share = np.zeros((len(all_keys[-1]), len(languages)))
    for k, (own, found) in enumerate(level[order]):
        share[np.searchsorted(all_keys[-1], own), k] = found / found.sum()
    cross = -(share.T @ logs)  # row: whose text, column: whose model
    own = np.diag(cross).copy()
    spread = np.sqrt(np.maximum(np.einsum("gk,gk->k", share, logs ** 2) - own ** 2, 0))
    np.fill_diagonal(cross, np.log(CLASSES))
    return CharModel(languages, all_keys, [np.log(p).astype(np.float32) for p in all_probs], all_contexts,
                     [np.log(w).astype(np.float32) for w in all_weights], own, spread, cross.min(axis=0))
