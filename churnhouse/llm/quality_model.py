"""A quality classifier: hashed word n-grams in a logistic regression.

Each text becomes the n-grams of its words and of the words' forms (capitals,
figures, marks, a repeat of the word before), hashed into a fixed number of
weights. Follow-the-regularised-leader updates learn the weights; their L1 term
keeps most at zero. A score is the logistic function of the sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import byte_list, map_batches, whole_rows
from churnhouse.llm.hashing import WordHasher, mixed

BITS = 18
# Each byte's class: capital, small or non-ASCII letter, digit, white space, other mark.
_CLASS = np.array(
    [
        0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 or b >= 128 else 2 if 48 <= b <= 57 else 3 if b in b" \t\n\r\x0b\x0c" else 4
        for b in range(256)
    ]
)


def features(hasher: WordHasher, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Weights' places and values of one text: shares of its n-grams, to unit length."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0)
    starts, ends, words = hasher.words(data)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0)
    kinds = _CLASS[data]
    form = np.zeros(len(starts), dtype=np.uint64)
    for kind in (0, 1, 2, 4):
        count = np.concatenate(([0], np.cumsum(kinds == kind)))
        n = count[ends] - count[starts]
        form = form * np.uint64(3) + np.minimum(n, 2).astype(np.uint64)
    again = np.concatenate(([False], words[1:] == words[:-1]))
    form = mixed(form * np.uint64(2) + again + np.uint64(1))
    grams = [words, form, mixed(form[1:] + form[:-1] * np.uint64(3)), mixed(words[1:] + words[:-1] * np.uint64(3))]
    if len(form) > 2:
        grams.append(mixed(form[2:] + form[1:-1] * np.uint64(5) + form[:-2] * np.uint64(7)))
    places, counts = np.unique(np.concatenate(grams) >> np.uint64(64 - BITS), return_counts=True)
    values = np.log1p(counts)
    return places.astype(np.int64), values / np.sqrt((values**2).sum())


class Ftrl:
    """Follow-the-regularised-leader updates for logistic loss."""

    def __init__(self, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rest = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -rest / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(places, 2**BITS), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (logistic(w @ x) - label) * x
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + gradient**2


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def fit_quality(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 12_000,
    shard_rows: int = 2_000,
    updates: int = 4_000,
) -> np.ndarray:
    """Weights (the last is the intercept) learned from labelled texts.

    Uses at most about ``max_rows`` rows, those whose ids have the lowest hashes, dealt to
    tasks of about ``shard_rows`` that learn side by side, each going over its rows
    until it has made ``updates`` updates; their weights are averaged. Copies of a text
    count as often as they occur. Rows without a label are left out. Without any row all
    weights are zero.
    """
    rows = (
        labelled.filter(F.col(label_col).isNotNull())
        .select(F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    )
    # The bound is found from ids alone, so that no text is sorted.
    last, n = rows.select("order").orderBy("order").limit(max_rows).agg(F.max("order"), F.count("*")).first()
    if not n:
        return np.zeros(2**BITS + 1)
    sample = rows.filter(F.col("order") <= last).repartition(-(-n // shard_rows), "order").sortWithinPartitions("order")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model = WordHasher(), Ftrl()
        seen = [
            (*features(hasher, text), label)
            for batch in batches
            for text, label in zip(byte_list(batch["text"]), batch["label"].to_pylist())
        ]
        for _ in range(-(-updates // max(1, len(seen)))):
            for places, values, label in seen:
                model.learn(places, values, label)
        if seen:
            weights = model.weights(slice(None)).astype("<f4").tobytes()
            yield pa.RecordBatch.from_pydict({"weights": [weights], "n": [len(seen)]})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(2**BITS + 1), 0
        for batch in batches:
            for weights, n in zip(batch["weights"], batch["n"].to_pylist()):
                total += n * np.frombuffer(weights.as_buffer(), dtype="<f4")
                rows += n
        yield pa.RecordBatch.from_pydict({"weights": [(total / max(1, rows)).astype("<f4").tobytes()]})

    # One vector of weights per learning task meets in a task, not in the driver.
    learned = sample.mapInArrow(learn, "weights binary, n bigint").repartition(1)
    return np.frombuffer(bytes(learned.mapInArrow(average, "weights binary").first()[0]), dtype="<f4")


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every row of ``docs``. NULL, empty
    and wordless texts get the score of the intercept alone. Repeated rows stay
    repeated; other columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def make():
        model, hasher = shared.value, WordHasher()

        def each(batch: pa.RecordBatch):
            scores = []
            for text in byte_list(batch["text"]):
                places, values = features(hasher, text)
                scores.append(logistic(model[places] @ values + model[-1]))
            yield {"id": batch["id"], "score": scores}

        return each

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(plain, make, "score double", ["id"]).withColumnRenamed("id", id_col)


def keep_good_texts(docs: DataFrame, weights: np.ndarray, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``."""
    scored = score_quality(whole_rows(docs, text_col), weights, "row")
    return scored.filter(F.col("score") >= least).select("row.*")
