"""Score the quality of documents with a factorisation machine.

A text gives three groups of inputs: its words, hashed into buckets; figures on
its structure (sizes, repetition, kinds of characters); and its recorded length.
Besides a weight for each input, the model has a low-rank factor, and every pair
of inputs interacts by the product of their factors.  The sum over all pairs is
half of (squared sum - sum of squares), so scoring takes linear time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.llm.batches import SpanHasher, add_text_columns, mix, word_spans

BUCKETS = 2048
UPPER, LOWER, DIGIT, MARK, SYMBOL, LINE, BLANK, HIGH = range(8)


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, MARK, np.uint8)
    kinds[128:] = HIGH
    for kind, members in ((UPPER, range(65, 91)), (LOWER, range(97, 123)), (DIGIT, range(48, 58)),
                          (SYMBOL, b"#*$%&|<>"), (LINE, b"\n\r"), (BLANK, b" \t\v\f")):
        kinds[list(members)] = kind
    return kinds


class Inputs(NamedTuple):
    """Word entries (text number, bucket, value) and a row of figures for each text."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    figures: np.ndarray


class TextInputs:
    """Turns texts into the inputs of the model."""

    def __init__(self) -> None:
        self.kinds, self.hasher = byte_kinds(), SpanHasher()
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))

    def __call__(self, texts: list[str], recorded: list[float | None]) -> Inputs:
        data, starts, ends, first, offsets = word_spans(texts)
        n_texts, n_words = len(texts), np.diff(first)
        hashes = self.hasher(self.codes[data], starts, ends)
        of_text = np.repeat(np.arange(n_texts), n_words)
        keys, counts = np.unique(of_text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
        rows, buckets, values = keys // BUCKETS, keys % BUCKETS, np.log1p(counts)
        norms = np.sqrt(np.bincount(rows, values ** 2, n_texts))
        values /= norms[rows]
        most, kinds = np.zeros(n_texts), self.kinds[data]
        np.maximum.at(most, rows, counts)
        size = np.maximum(1, np.diff(offsets) - 1)
        shares = [np.diff(np.searchsorted(np.flatnonzero(kinds == k), offsets)) / size for k in range(HIGH + 1)]
        words = np.maximum(1, n_words)
        claimed = np.array([-1 if r is None else max(0, r) for r in recorded], float)
        figures = np.stack([
            np.log1p(n_words), np.log1p(np.bincount(of_text, ends - starts, n_texts) / words),
            np.bincount(rows, minlength=n_texts) / np.minimum(words, BUCKETS), most / words, *shares,
            np.log1p(np.maximum(0, claimed)), claimed < 0], axis=1)
        return Inputs(rows, buckets, values, figures)


class FactorizationMachine(NamedTuple):
    center: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scaled(self, figures: np.ndarray) -> np.ndarray:
        return np.clip((figures - self.center) / self.spread, -4, 4)

    def scores(self, x: Inputs) -> np.ndarray:
        """Probability of each text to be of good quality."""
        n, figures = len(x.figures), self.scaled(x.figures)
        w, v = self.weights[:BUCKETS], self.factors[:BUCKETS]
        linear = np.bincount(x.rows, w[x.buckets] * x.values, n) + figures @ self.weights[BUCKETS:]
        pairs = np.zeros(n)
        for f in range(v.shape[1]):
            own, rest = v[x.buckets, f] * x.values, self.factors[BUCKETS:, f]
            total = np.bincount(x.rows, own, n) + figures @ rest
            pairs += total ** 2 - np.bincount(x.rows, own ** 2, n) - figures ** 2 @ rest ** 2
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def fit_machine(words: np.ndarray, figures: np.ndarray, labels: np.ndarray, rank: int = 8, epochs: int = 30,
                rate: float = 0.02, penalty: float = 1e-4, batch: int = 256, seed: int = 7) -> FactorizationMachine:
    """Fit on a dense matrix of word values, by stochastic gradients with adapted steps (Adam)."""
    random = np.random.default_rng(seed)
    center, spread = figures.mean(axis=0), figures.std(axis=0) + 1e-3
    x = np.hstack([words, np.clip((figures - center) / spread, -4, 4)]).astype(np.float32)
    y = labels.astype(np.float32)
    share = np.clip(y.mean(), 0.01, 0.99)
    state = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(x.shape[1], np.float32),
             random.normal(0, 0.02, (x.shape[1], rank)).astype(np.float32)]
    slow, fast, step = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
    for _ in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            own = x[order[at:at + batch]]
            bias, w, v = state
            total, square = own @ v, own ** 2
            z = bias + own @ w + 0.5 * (total ** 2 - square @ v ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[order[at:at + batch]]) / len(own)
            slopes = [error.sum(keepdims=True), own.T @ error + penalty * w,
                      own.T @ (error[:, None] * total) - v * (square.T @ error)[:, None] + penalty * v]
            step += 1
            for p, g, a, b in zip(state, slopes, slow, fast, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g ** 2 - b)
                p -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(center, spread, float(state[0][0]), state[1].astype(float), state[2].astype(float))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> FactorizationMachine:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``quality`` (1 is good).

    At most ``max_rows`` documents are used, chosen by a hash of their id; the
    fit needs no more, and they are all that the driver gets.  Where an id has
    several labels the majority holds (good if even); of several texts the last
    one in text order is read.  Without any label every text scores 0.5.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("n_chars").cast("double"))
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.max(F.struct("text", "n_chars")).alias("own"))
            .select("doc_id", "label", "own.*"))
    entry = [T.StructField("__" + n, T.BinaryType()) for n in ("buckets", "values", "figures")]

    def prepare():
        inputs = TextInputs()

        def compute(texts: list[str]) -> list:
            x = inputs(texts, [None] * len(texts))
            cuts = np.searchsorted(x.rows, np.arange(len(texts) + 1))
            pairs = list(zip(cuts[:-1], cuts[1:], strict=True))
            return [[x.buckets[a:b].astype("<i4").tobytes() for a, b in pairs],
                    [x.values[a:b].astype("<f4").tobytes() for a, b in pairs], [f.tobytes() for f in x.figures]]

        return compute

    found = sorted(add_text_columns(rows, "text", entry, prepare).drop("text").collect(), key=lambda r: r.doc_id)
    if not found:
        n = len(TextInputs()([""], [None]).figures[0])
        return FactorizationMachine(np.zeros(n), np.ones(n), 0.0, np.zeros(BUCKETS + n), np.zeros((BUCKETS + n, 1)))
    words = np.zeros((len(found), BUCKETS), np.float32)
    for i, r in enumerate(found):
        words[i, np.frombuffer(r["__buckets"], "<i4")] = np.frombuffer(r["__values"], "<f4")
    figures = np.stack([np.frombuffer(r["__figures"]) for r in found])
    known = np.array([r.n_chars if r.n_chars is not None else -1 for r in found])
    figures[:, -2:] = np.stack([np.log1p(np.maximum(0, known)), known < 0], axis=1)
    return fit_machine(words, figures, np.array([r.label for r in found]))


def score_quality(docs: DataFrame, model: FactorizationMachine, text_column: str = "text",
                  length_column: str = "n_chars", score_column: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    A null text scores as an empty one.  The recorded length may be null.  A
    column of the new name is replaced; rows stay as they are, repeated ones too.
    """
    def prepare():
        inputs = TextInputs()
        return lambda texts, lengths: [model.scores(inputs(texts, lengths))]

    return add_text_columns(docs, text_column, [T.StructField(score_column, T.DoubleType())], prepare,
                            with_column=length_column)
