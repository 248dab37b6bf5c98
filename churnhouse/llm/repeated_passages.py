"""Passages that repeat across a corpus, wherever in a text they lie.

Texts are cut into short blocks at places chosen by their content: a cut lies where the hash of
the next words is the least far around. A passage is therefore cut alike in every text that holds
it, whatever stands before and after. Blocks that occur more than once are found by their hashes,
and neighbouring ones are joined. What is still shorter than a passage is settled exactly: all
windows of a passage's length around it are compared with those around its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnhouse.llm.batches import byte_list, map_batches, small, stored
from churnhouse.llm.hashing import WordHasher, mixed, word_runs

#: Words on each side that a cut depends on.
REACH = 5
_TRIGRAM = 3


def block_cuts(words: np.ndarray) -> np.ndarray:
    """Word places at which blocks begin, 0 and the number of words included."""
    if len(words) <= 2 * REACH + _TRIGRAM:
        return np.array([0, len(words)])
    runs = word_runs(words, _TRIGRAM)
    edge = np.full(REACH, np.iinfo(np.uint64).max, dtype=np.uint64)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate((edge, runs, edge)), REACH)
    before, after = around[: len(runs)].min(axis=1), around[REACH + 1 :].min(axis=1)
    # The first of equal runs counts, so a repeated word is no place to cut again and again.
    least = np.flatnonzero((runs < before) & (runs <= after[: len(runs)]))
    return np.unique(np.concatenate(([0], least, [len(words)])))


def _blocks(texts: DataFrame) -> DataFrame:
    """``row``, word places ``first`` and ``last`` (exclusive) and ``key`` of every block."""

    def make():
        hasher = WordHasher()

        def each(batch: pa.RecordBatch):
            rows, firsts, lasts, keys = [], [], [], []
            for row, text in zip(batch["row"].to_pylist(), byte_list(batch["text"])):
                words = hasher.words(np.frombuffer(text.lower(), dtype=np.uint8))[2]
                cuts = block_cuts(words)
                long_enough = np.diff(cuts) > REACH
                first, last = cuts[:-1][long_enough], cuts[1:][long_enough]
                if not len(first):
                    continue
                runs = mixed(word_runs(words, _TRIGRAM))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(runs, dtype=np.uint64)))
                keys.append(mixed(sums[last - _TRIGRAM + 1] - sums[first] + (last - first).astype(np.uint64)))
                rows.append(np.full(len(first), row))
                firsts.append(first)
                lasts.append(last)
            if rows:
                yield {
                    "row": np.concatenate(rows),
                    "first": np.concatenate(firsts).astype(np.int32),
                    "last": np.concatenate(lasts).astype(np.int32),
                    "key": np.concatenate(keys).view(np.int64),
                }

        return each

    return stored(map_batches(texts, make, "row bigint, first int, last int, key bigint"))


def _runs(hits: DataFrame) -> DataFrame:
    """Neighbouring repeated blocks of a text joined, copies apart from first occurrences."""
    order = Window.partitionBy("row").orderBy("first")
    follows = (F.lag("last").over(order) == F.col("first")) & (F.lag("removed").over(order) == F.col("removed"))
    numbered = hits.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int"))
    return (
        numbered.withColumn("run", F.sum("begins").over(order))
        .groupBy("row", "run", "removed")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("key").alias("cluster"))
        .drop("run")
    )


def _windows(runs: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Every run again, with its place in code points if it is long enough by itself, else once for
    every window around it, with the window's place and ``hash``."""
    gathered = runs.groupBy("row").agg(F.collect_list(F.struct("first", "last", "removed", "cluster")).alias("runs"))

    def make():
        hasher = WordHasher()

        def each(batch: pa.RecordBatch):
            out: dict[str, list] = {name: [] for name in ("row", "run", "removed", "cluster", "start", "end", "hash")}
            for row, text, found in zip(
                batch["row"].to_pylist(), byte_list(batch["text"]), batch["runs"].to_pylist()
            ):
                data = np.frombuffer(text.lower(), dtype=np.uint8)
                starts, ends, words = hasher.words(data)
                # Code points before each byte.
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                windows = word_runs(words, least_words)
                for run in found:
                    first, last = run["first"], run["last"]
                    if last - first >= least_words:
                        places, length, hashes = np.array([first]), last - first, [None]
                    elif len(words) < least_words:
                        continue
                    else:
                        places = np.arange(max(0, last - least_words), min(first, len(words) - least_words) + 1)
                        length, hashes = least_words, windows[places].view(np.int64).tolist()
                    out["start"] += points[starts[places]].tolist()
                    out["end"] += points[ends[places + length - 1]].tolist()
                    out["hash"] += hashes
                    for name, value in (("row", row), ("run", first), ("removed", run["removed"]), ("cluster", run["cluster"])):
                        out[name] += [value] * len(places)
            yield out

        return each

    schema = "row bigint, run int, removed boolean, cluster bigint, start int, end int, hash bigint"
    return stored(map_batches(texts.join(small(gathered), "row"), make, schema, rows=500))


def repeated_passages(texts: DataFrame, least_words: int) -> DataFrame:
    """Passages of at least ``least_words`` words that occur more than once in ``texts``, which has
    ``row`` (a name of each text, in no case NULL), ``id`` and ``text``.

    Returns ``row``, ``start`` and ``end`` (code points), ``cluster`` and ``removed``: false where a
    passage occurs first, by id and place. Letters A-Z count as small ones."""
    blocks = _blocks(texts.select("row", "text"))
    ids = texts.select("row", "id").distinct()
    # Copies are combined by key before they move.
    repeated = blocks.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("key")
    hits = stored(blocks.join(repeated, "key").join(ids, "row"))
    firsts = hits.groupBy("key").agg(F.min(F.struct("id", "row", "first")).alias("at"))
    hits = hits.join(firsts, "key").withColumn("removed", ~F.struct("id", "row", "first").eqNullSafe(F.col("at")))
    found = _windows(_runs(hits), texts.select("row", "text"), least_words)
    shared = found.filter("hash is not null").groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    settled = found.filter("hash is not null").join(shared.select("hash"), "hash")
    columns = ["row", "run", "removed", "cluster", "start", "end"]
    return (
        found.filter("hash is null")
        .select(*columns)
        .union(settled.select(*columns))
        .groupBy("row", "run", "removed", "cluster")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
