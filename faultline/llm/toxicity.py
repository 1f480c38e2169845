"""Toxicity categories by a chain of linear classifiers.

The categories have a fixed order.  Each gets a logistic model over the words of
a text and the probabilities of the categories before it.  While training, those
earlier probabilities come from models that did not see the row (out of fold),
so that later models learn from inputs as uncertain as they get in use.

The models are fitted on a bounded sample of the labelled rows and applied to
every whole text.  Words are runs of ASCII letters, digits and characters beyond
ASCII, with A to Z lower-cased.  Null and empty texts have no words and get the
models' base rates.  Without labelled texts every probability is 0.

Each model keeps the ``KEPT_WORDS`` words that tell its classes apart best, among
those in at least ``LEAST_TEXTS`` training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.textarrays import text_blocks, words_of

SLOTS = 1 << 18
TRAINING_ROWS = 20_000
FOLDS = 5
KEPT_WORDS = 2000
LEAST_TEXTS = 5

_STEPS = 300


def word_slots(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed words of each text."""
    for block in text_blocks(column):
        words, _, _, bounds = words_of(block, lower=True, marks_break=True)
        slots = (words >> np.uint64(46)).astype(np.int32)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(slots[start:end])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Weights of single words and of the earlier categories' log-odds."""

    slots: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    base: float

    @classmethod
    def fit(cls, rows: np.ndarray, slots: np.ndarray, odds: np.ndarray, truth: np.ndarray) -> LinearModel:
        """Fit on (row, slot) pairs; words that tell the classes apart are kept."""
        positive = truth.sum()
        seen = np.bincount(slots, minlength=SLOTS)
        hits = np.bincount(slots, truth[rows], minlength=SLOTS)
        rate = positive / max(len(truth), 1)
        surprise = np.abs(hits - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
        surprise[seen < LEAST_TEXTS] = 0
        kept = np.sort(np.argsort(-surprise, kind="stable")[:KEPT_WORDS])
        place = np.full(SLOTS, -1)
        place[kept] = np.arange(len(kept))
        inside = place[slots] >= 0
        at, words = rows[inside], place[slots[inside]]
        start = float(np.log((positive + 0.5) / (len(truth) - positive + 0.5)))
        weights, earlier, base = np.zeros(len(kept)), np.zeros(odds.shape[1]), start
        speed = np.full(len(kept) + odds.shape[1] + 1, 1e-6)
        for _ in range(_STEPS):  # gradient steps scaled by past gradients
            score = np.bincount(at, weights[words], minlength=len(truth)) + odds @ earlier + base
            error = (_logistic(score) - truth) / len(truth)
            slope = np.concatenate([np.bincount(words, error[at], minlength=len(kept)) + 1e-5 * weights,
                                    odds.T @ error, [error.sum()]])
            speed += slope ** 2
            step = 0.5 * slope / np.sqrt(speed)
            weights, earlier = weights - step[:len(kept)], earlier - step[len(kept):-1]
            base -= step[-1]
        return cls(kept, weights, earlier, base)

    def scores(self, rows: np.ndarray, slots: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        table = np.zeros(SLOTS)
        table[self.slots] = self.weights
        return np.bincount(rows, table[slots], minlength=len(odds)) + odds @ self.earlier + self.base


def fit_chain(slots: list[np.ndarray], truth: np.ndarray) -> list[LinearModel]:
    """One model per column of ``truth``, in order."""
    rows, flat = np.repeat(np.arange(len(slots)), [len(x) for x in slots]), np.concatenate(slots)
    fold = np.arange(len(slots)) % FOLDS
    odds, chain = np.zeros((len(slots), 0)), []
    for column in range(truth.shape[1]):
        target = truth[:, column].astype(float)
        chain.append(LinearModel.fit(rows, flat, odds, target))
        if column + 1 < truth.shape[1]:
            unseen = np.zeros(len(slots))
            for part in range(FOLDS):
                inside = fold != part
                number = np.cumsum(inside) - 1
                own = inside[rows]
                model = LinearModel.fit(number[rows[own]], flat[own], odds[inside], target[inside])
                unseen[~inside] = model.scores(rows, flat, odds)[~inside]
            odds = np.column_stack([odds, np.clip(unseen, -8, 8)])
    return chain


def chain_probabilities(chain: list[LinearModel], slots: list[np.ndarray]) -> np.ndarray:
    """Probability of each category (column) for each text."""
    rows = np.repeat(np.arange(len(slots)), [len(x) for x in slots])
    flat = np.concatenate(slots) if slots else np.zeros(0, np.int32)
    odds = np.zeros((len(slots), 0))
    for model in chain:
        odds = np.column_stack([odds, np.clip(model.scores(rows, flat, odds), -8, 8)])
    return _logistic(odds)


def classify_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                      text_col: str = "text", max_training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per row of ``docs``: the id and a probability ``p_<category>`` each.

    ``labels`` holds the id and one 0/1 column per category.  At most
    ``max_training_rows`` ids, chosen by hash, are used for training.
    """
    spark = docs.sparkSession
    chosen = (labels.select(F.col(id_col).alias("id"), F.array(*[F.col(x).cast("int") for x in categories])
                            .alias("truth"))
              .where(F.col("id").isNotNull() & F.forall("truth", lambda x: x.isNotNull()))
              .groupBy("id").agg(F.max("truth").alias("truth"))
              .orderBy(F.xxhash64("id"), "id").limit(max_training_rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("truth"),
                 pa.array(list(word_slots(batch.column("text"))), pa.list_(pa.int32()))],
                ["id", "truth", "slots"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = (texts.join(F.broadcast(chosen), "id").select("id", "truth", "text")
            .mapInArrow(read, f"id {kind}, truth array<int>, slots array<int>").toArrow())
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    slots = rows.column("slots").combine_chunks()
    slots = [slots[int(x)].values.to_numpy() for x in order]
    truth = np.array(rows.column("truth").to_pylist()).reshape(-1, len(categories))[order]
    chain = spark.sparkContext.broadcast(fit_chain(slots, truth) if slots else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(categories))) if chain.value is None else \
                chain_probabilities(chain.value, list(word_slots(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(x) for x in found.T]],
                                             ["id", *[f"p_{x}" for x in categories]])

    return texts.mapInArrow(score, ", ".join([f"id {kind}", *[f"`p_{x}` double" for x in categories]])) \
        .withColumnRenamed("id", id_col)
