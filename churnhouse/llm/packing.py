"""Packing the token ids of documents into training sequences of one length.

A document gives as many whole windows as it has, and a remainder. Remainders are
known by their length alone, so a histogram of fewer than ``window`` numbers describes
those of any corpus. All combinations of two and three lengths that fill a window
exactly are enumerated, and non-negative least squares finds how often to use each so that
the remainders are used up. The counts are rounded; what is left is packed greedily, first by
whole remainders that fill a window, then end to end, cut where a window ends.
Only the very last sequence can be short.

The plan lists places by length and rank. Spark ranks the remainders of each length in blocks,
one for each task that encoded texts, so that no length is ever gathered.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.llm.batches import map_batches, small, stored, text_list
from churnhouse.llm.bpe import load_tokenizer
from churnhouse.llm.rank_encoding import rank_encoder

#: Ranks within a length stay below this; a length and a rank make one sortable number.
_RANKS = 2**44


def window_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths that add up to ``window``, the last perhaps 0."""
    known = np.zeros(window + 1, dtype=bool)
    known[lengths] = True
    known[0] = True
    # Windows above 1,024 take every n-th length as the longest of three.
    longest = lengths[:: max(1, window // 1024)]
    rows = []
    for a in longest.tolist():
        b = lengths[(lengths <= a) & (lengths >= (window - a + 1) // 2) & (lengths <= window - a)]
        b = b[known[window - a - b]]
        rows.append(np.stack([np.full(len(b), a), b, window - a - b], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 3), dtype=np.int64)


def combination_counts(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each combination: the non-negative least squares solution, by
    gradient steps with momentum, of using every length as often as it occurs."""

    def used(counts: np.ndarray) -> np.ndarray:
        total = np.bincount(combinations.ravel(), np.repeat(counts, 3), minlength=len(histogram))
        total[0] = 0
        return total

    # Bounds the curvature of each count, so that every step lowers the error.
    steps = 1 / np.maximum(used(np.ones(len(combinations)))[combinations].sum(axis=1), 1)
    counts = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(rounds):
        error = histogram - used(ahead)
        new = np.maximum(ahead + steps * error[combinations].sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - counts)
        counts, momentum = new, faster
    return counts


def greedy_combinations(left: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Combinations that fill a window from what is left, longest lengths first."""
    for a in range(window - 1, 0, -1):
        b = np.arange(min(a, window - a), 0, -1)
        while left[a]:
            c = window - a - b
            fits = (left[b] > 0) & ((c == 0) | (left[c] > 0)) & (c <= b)
            fits &= (left[b] >= 1 + (b == a) + (c == b)) & (left[a] >= 1 + (b == a) + (c == a))
            if not fits.any():
                break
            at = int(fits.argmax())
            yield a, int(b[at]), int(c[at])


class Places:
    """Where pieces go, by length and rank.

    All sequences lie on one line, ``window`` places each. The pieces of a length whose ranks
    begin at ``first`` lie at ``base``, ``base + stride`` and so on.
    """

    def __init__(self, histogram: np.ndarray, windows: int, window: int):
        """``histogram[n]`` remainders have ``n`` tokens; ``windows`` pieces fill a window."""
        self.window = window
        self._rows: list[tuple[int, int, int]] = [(window * _RANKS, 0, window)]
        self._sequences = windows
        self._left = histogram.astype(np.int64).copy()
        self._left[0] = 0
        self._all = self._left.copy()

        combinations = window_combinations(np.flatnonzero(self._left), window)
        counts = combination_counts(combinations, self._left)
        order = np.argsort(-counts, kind="stable")
        # Rounding the running sum keeps the number of sequences where most counts are below one.
        whole = np.diff(np.floor(np.cumsum(counts[order]) + 0.5), prepend=0).astype(np.int64)
        for at in np.flatnonzero(whole).tolist():
            self._use(combinations[order[at]].tolist(), int(whole[at]))
        for combination in greedy_combinations(self._left, window):
            self._use(combination)

        base = self._sequences * window
        for length in np.flatnonzero(self._left)[::-1].tolist():
            self._rows.append((length * _RANKS + int(self._all[length] - self._left[length]), base, length))
            base += length * int(self._left[length])
        self._first, self._base, self._stride = np.array(sorted(self._rows), dtype=np.int64).T

    def _use(self, combination: Iterable[int], most: int | None = None) -> None:
        """Fill sequences with these lengths, ``most`` times or as often as they last."""
        lengths = [n for n in combination if n]
        lasts = min(int(self._left[n]) // times for n, times in Counter(lengths).items())
        times = lasts if most is None else min(most, lasts)
        if not times:
            return
        offset = 0
        for n in lengths:
            rank = int(self._all[n] - self._left[n])
            self._rows.append((n * _RANKS + rank, self._sequences * self.window + offset, self.window))
            self._left[n] -= times
            offset += n
        self._sequences += times

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The place on the line of each piece."""
        keys = lengths * _RANKS + ranks
        row = np.searchsorted(self._first, keys, side="right") - 1
        return self._base[row] + (keys - self._first[row]) * self._stride[row]


def _encoded(docs: DataFrame, tokenizer_path: str, window: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Ids of every document, with its whole windows and remainder and how many of each
    its task had before."""
    shared = load_tokenizer(docs.sparkSession, tokenizer_path)
    end = struct.pack("<I", end_id)

    def make():
        encoder, part = rank_encoder(shared.value), TaskContext.get().partitionId()
        seen, windows_seen = Counter(), 0

        def each(batch: pa.RecordBatch):
            nonlocal windows_seen
            data = [encoder.encode(text) + end for text in text_list(batch["text"])]
            lengths = np.array([len(d) // 4 for d in data], dtype=np.int64)
            windows, rest = np.divmod(lengths, window)
            ranks = []
            for n in rest.tolist():
                ranks.append(seen[n])
                seen[n] += 1
            windows_rank = windows_seen + np.cumsum(windows) - windows
            windows_seen += int(windows.sum())
            offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
            yield {
                "id": batch["id"],
                "part": np.full(len(data), part),
                "windows": windows,
                "windows_rank": windows_rank,
                "rest": rest,
                "rest_rank": ranks,
                "ids": pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(data), dtype=np.int32))),
            }

        return each

    schema = "part bigint, windows bigint, windows_rank bigint, rest bigint, rest_rank bigint, ids array<int>"
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), make, schema, ["id"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of every document's token ids and their places in sequences of ``window`` ids.

    Every text is encoded and ``end_id`` appended; each id lies in exactly one piece. Returns the
    document's id, ``start`` (its ids before the piece), ``length``, ``ids``, ``ids_crc32``
    (of little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``.
    NULL and empty texts hold the end id alone. Rows with equal or NULL ids are
    documents of their own. An empty table has no pieces.
    """
    encoded = stored(_encoded(docs, tokenizer_path, window, end_id, id_col, text_col))
    # At most `window` rows for each task that encoded texts.
    counts = encoded.groupBy("part", "rest").agg(F.count("*").alias("n"), F.sum("windows").alias("windows"))
    parts = counts.groupBy("part").agg(F.sum("windows").alias("windows"))

    def earlier(column: str, *keys: str):
        before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    blocks = counts.select("part", "rest", earlier("n", "rest").alias("rest_before")).join(
        parts.select("part", earlier("windows").alias("windows_before")), "part"
    )
    histogram, windows = np.zeros(window + 1, dtype=np.int64), 0
    for row in counts.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("windows").alias("windows")).collect():
        histogram[row.rest] = row.n
        windows += row.windows
    places = docs.sparkSession.sparkContext.broadcast(Places(histogram, windows, window))

    def make():
        def each(batch: pa.RecordBatch):
            yield _pieces(batch, places.value)

        return each

    ranked = encoded.join(small(blocks), ["part", "rest"]).select(
        "id",
        "ids",
        "windows",
        "rest",
        (F.col("windows_rank") + F.col("windows_before")).alias("windows_rank"),
        (F.col("rest_rank") + F.col("rest_before")).alias("rest_rank"),
    )
    schema = (
        "start bigint, length bigint, ids array<int>, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    )
    return map_batches(ranked, make, schema, ["id"]).withColumnRenamed("id", id_col)


def _pieces(batch: pa.RecordBatch, places: Places) -> dict:
    """All pieces of a batch of documents, in the order of their ids."""
    window = places.window
    windows, rest, windows_rank, rest_rank = (
        batch[name].to_numpy() for name in ("windows", "rest", "windows_rank", "rest_rank")
    )
    rest_place = places.find(rest, rest_rank)
    # A remainder that crosses the end of a sequence becomes two pieces.
    head = np.minimum(rest, window - rest_place % window)
    per_doc = windows + (rest > 0) + (head < rest)
    doc = np.repeat(np.arange(len(rest)), per_doc)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    whole, second = number < windows[doc], number > windows[doc]
    length = np.where(whole, window, np.where(second, (rest - head)[doc], head[doc]))
    start = np.minimum(number, windows[doc]) * window + np.where(second, head[doc], 0)
    place = np.where(
        whole,
        places.find(np.full(len(doc), window), windows_rank[doc] + np.where(whole, number, 0)),
        rest_place[doc] + np.where(second, head[doc], 0),
    )
    ids = batch["ids"].flatten()
    ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
    data, at = memoryview(ids.to_numpy()).cast("B"), (4 * ends.astype(np.int64)).tolist()
    return {
        "id": batch["id"].take(pa.array(doc)),
        "start": start,
        "length": length,
        "ids": pa.ListArray.from_arrays(pa.array(ends), ids),
        "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])],
        "doc_tokens": (windows * window + rest)[doc],
        "sequence_id": place // window,
        "offset": place % window,
    }


def packed_sequences(pieces: DataFrame, window: int = 1024, pad_id: int = 0) -> DataFrame:
    """``sequence_id`` and the ``ids`` of every sequence, ready for training. A sequence shorter
    than ``window`` is padded to it, unless its length is a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform("parts", lambda part: part["ids"]))
    missing = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(window - F.size("ids"))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids.alias("ids"))
        .withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_id), missing)))
    )
