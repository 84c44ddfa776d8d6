"""A quality classifier that stays readable: an additive model with pairwise interactions.

Each feature has a lookup table over its bins, and a few pairs of features have one over both. The tables
are learned by boosting in turn: every round adds one shallow tree to each. Scoring looks the bins up and
adds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from daybook.llm.perplexity import SYMBOLS, repeated_words
from daybook.llm.texts import hash_all, labelled_sample, map_slices

SAMPLE_ROWS = 20_000
BINS = 32
PAIRS = 6
ROUNDS = 150
RATE = 0.15
THRESHOLD = 0.7
FEATURES = ("log_words", "word_length", "capitals", "digits", "symbols", "bars", "exclamations", "sentence_marks",
            "line_breaks", "distinct_words", "commonest_word", "repeated_runs", "repeated_lines")
COLUMNS = {"doc_id": "long", "score": "double", "predicted": "int"}


def text_features(text: str | None) -> list[float]:
    """Figures of a whole text that do not depend on its language; all 0 without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    hashes = hash_all(data.split())
    n = len(hashes)
    if not n:
        return [0.0] * len(FEATURES)
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)

    def of(marks: bytes) -> float:
        return float(chars[np.frombuffer(marks, np.uint8)].sum())

    letters = chars[65:91].sum() + chars[97:123].sum() + 1
    counts = np.unique(hashes, return_counts=True)[1]
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return [np.log(n), len(text) / n, chars[65:91].sum() / letters, chars[48:58].sum() / n, of(SYMBOLS) / n, of(b"|") / n,
            of(b"!?") / n, of(b".,;:") / n, len(lines) / n, len(counts) / n, counts.max() / n, repeated_words(hashes) / n,
            1 - len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = np.full(len(values), self.start)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def shallow_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """Best tree with one cut per axis of a table of gradient sums: the value of each cell, and the gain."""
    sums = []
    for table in (slope, curve):
        below = table
        for axis in range(table.ndim):
            below = np.cumsum(below, axis=axis)
        sums.append(below)
    leaves = []
    for below in sums:
        if below.ndim == 1:
            leaves.append(np.stack([below, below[-1] - below]))
        else:
            row, column = below[:, -1:], below[-1:, :]
            leaves.append(np.stack([below, row - below, column - below, below[-1, -1] - row - column + below]))
    gains = (leaves[0] ** 2 / (leaves[1] + 1.0)).sum(axis=0)
    cut = np.unravel_index(np.argmax(gains), gains.shape)
    steps = [part[cut] / (weight[cut] + 1.0) for part, weight in zip(*leaves, strict=True)]
    out = np.empty(slope.shape)
    if slope.ndim == 1:
        out[:cut[0] + 1], out[cut[0] + 1:] = steps
    else:
        i, j = cut[0] + 1, cut[1] + 1
        out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = steps
    return out, float(gains[cut])


def fit_additive(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables of single features, then those of the pairs that explain most of what is left."""
    model = AdditiveModel([np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.empty(0)
                           for column in values.T])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.start = float(np.log(share / (1 - share)))
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    if not len(labels):
        return model
    bins, total = model.bins(values), np.full(len(labels), model.start)

    def sums(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return tuple(np.bincount(cells, weight, int(np.prod(shape))).reshape(shape)
                     for weight in (labels - chance, chance * (1 - chance)))

    for _ in range(ROUNDS):
        for k, size in enumerate(sizes):
            step = RATE * shallow_tree(*sums(bins[:, k], (size,)))[0]
            model.tables[k] += step
            total += step[bins[:, k]]
    cells = {(a, b): bins[:, a] * sizes[b] + bins[:, b] for a in range(len(sizes)) for b in range(a + 1, len(sizes))}
    gain = {pair: shallow_tree(*sums(cell, (sizes[pair[0]], sizes[pair[1]])))[1] for pair, cell in cells.items()}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in model.pairs]
    for _ in range(ROUNDS // 2):
        for table, pair in zip(model.pair_tables, model.pairs, strict=True):
            step = RATE * shallow_tree(*sums(cells[pair], table.shape))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``limit`` labelled documents. Without labels every text gets the same score."""
    columns = {"label": "int", "features": "array<double>"}
    rows = map_slices(labelled_sample(documents, labels, label, limit),
                      lambda part: {"label": part["label"], "features": [text_features(t) for t in part["text"]]}, columns).toPandas()
    values = np.array(rows["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort(values.T)
    return fit_additive(values[order], rows["label"].to_numpy(np.float64)[order])


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.7) of every row of (doc_id, text).

    Null and empty texts are scored as texts without words, repeated rows alike; other columns are ignored.
    """
    def run(part: dict[str, list]) -> dict:
        scores = model.score(np.array([text_features(text) for text in part["text"]], np.float64).reshape(-1, len(FEATURES)))
        return {"doc_id": part["doc_id"], "score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}
    return map_slices(documents.select("doc_id", "text"), run, COLUMNS)
