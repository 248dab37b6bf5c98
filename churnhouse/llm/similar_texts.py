"""Joining texts whose word runs overlap: an exact Jaccard self-join.

A text is the set of its k-word runs. If two sets are similar enough, few of a
set's members can be missing from the other, so a short prefix of each set, in
one order for all, must share a member. The order puts rare runs first. Rare
runs are indexed one by one. Runs that very many texts share, such as legal
lines, select nothing alone; where a text is too short of rare runs its prefix
is extended and pairs of frequent runs are indexed instead.

How many prefix runs two texts have to themselves bounds their overlap, which
removes most candidates. Next, short sketches of the sets show which pairs surely
differ too much, so that few texts have to travel. The rest are verified on the whole sets: first
against the text of the group that has least to itself, then, between texts
still unlinked, all that the bound allows. Groups of copies thus cost about one
comparison per text. Texts with equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import byte_list, discard, map_batches, small, stored
from churnhouse.llm.components import connected_components
from churnhouse.llm.hashing import WordHasher, set_key


@dataclass(frozen=True)
class JoinSettings:
    words: int = 5
    #: Least similarity, in percent.
    percent: int = 80
    #: Texts that must share a run for it to count as frequent.
    frequent: int = 50
    #: Frequent runs to tell apart, the most frequent first; others count as rare.
    most_frequent_runs: int = 500_000
    #: Pairs of frequent runs are indexed for sets up to this size. Above, their
    #: number would grow with the square of the set, and single runs are indexed.
    paired_up_to: int = 100


def allowed_missing(n: int, percent: int) -> int:
    """Members of a set of ``n`` that a similar set can lack."""
    return n - (percent * n + 99) // 100


def signatures(tokens: np.ndarray, frequent: np.ndarray, s: JoinSettings) -> tuple[np.ndarray, int, int]:
    """The index entries of a set, even for rare runs and odd for frequent ones; how
    many are of rare runs; and where these end in the order of all rare runs."""
    need = allowed_missing(len(tokens), s.percent) + 1
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        common = frequent[place] == tokens
        rare, often = tokens[~common][:need], tokens[common]
    else:
        rare, often = tokens[:need], tokens[:0]
    out = [rare & ~np.uint64(1)]
    if (rest := need - len(rare)) > 0:
        if len(tokens) <= s.paired_up_to:
            a, b = np.triu_indices(min(len(often), rest + 1), 1)
            out.append((often[a] * np.uint64(3) + often[b]) | np.uint64(1))
        if 100 * len(tokens) > s.percent * s.paired_up_to:
            out.append(often[:rest] | np.uint64(1))
    # A set that runs out of rare runs has all of them in its prefix.
    end = int(rare[-1] >> np.uint64(1)) if rest <= 0 else 2**63 - 1
    return np.unique(np.concatenate(out)), len(rare), end


def similar_enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _text_sets(docs: DataFrame, s: JoinSettings) -> tuple[DataFrame, DataFrame]:
    """Per row of ``docs`` its id, set size ``n`` and set ``key``; and the runs that
    several texts of a batch share, with counts."""

    def make():
        hasher = WordHasher()

        def each(batch: pa.RecordBatch):
            sets = [hasher.shingles(text, s.words) for text in byte_list(batch["text"])]
            keys = [set_key(tokens) for tokens in sets]
            yield {"id": batch["id"], "key": keys, "n": [len(t) for t in sets], "run": pa.nulls(len(sets), pa.int64())}
            runs, counts = np.unique(
                np.concatenate([np.zeros(0, np.uint64), *dict(zip(keys, sets)).values()]), return_counts=True
            )
            runs, counts = runs[counts >= 3], counts[counts >= 3]
            yield {"id": pa.nulls(len(runs), batch["id"].type), "key": pa.nulls(len(runs), pa.int64()), "n": counts, "run": _long(runs)}

        return each

    found = stored(map_batches(docs, make, "key bigint, n bigint, run bigint", ["id"], rows=4_000))
    return found.filter(F.col("run").isNull()).drop("run"), found.filter(F.col("run").isNotNull()).select("run", "n")


def odd_sketch(tokens: np.ndarray) -> bytes:
    """One bit, at least, per member of a set: whether an odd number of members fall on
    it. The sketches of two sets never differ in more bits than the sets in members."""
    bits = max(8, 1 << (len(tokens) - 1).bit_length())
    places = (tokens >> np.uint64(32)).astype(np.int64) & (bits - 1)
    return np.packbits(np.bincount(places, minlength=bits) & 1).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A number of members that the sets of two sketches surely don't share."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    # Both lengths are powers of two, so the longer sketch folds onto the shorter.
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def _index(docs: DataFrame, frequent: np.ndarray, s: JoinSettings) -> DataFrame:
    """Every different set, once a task or more: ``key``, ``n``, ``rare``, ``end``, ``sketch`` and index ``entries``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def make():
        hasher, seen = WordHasher(), set()

        def each(batch: pa.RecordBatch):
            rows = []
            for text in byte_list(batch["text"]):
                tokens = hasher.shingles(text, s.words)
                # Sets of one member equal any set they resemble.
                if len(tokens) > 1 and (key := set_key(tokens)) not in seen:
                    seen.add(key)
                    entries, rare, end = signatures(tokens, shared.value, s)
                    rows.append((key, len(tokens), rare, end, odd_sketch(tokens), entries.view(np.int64)))
            if rows:
                yield dict(zip(("key", "n", "rare", "end", "sketch", "entries"), zip(*rows)))

        return each

    schema = "key bigint, n bigint, rare bigint, end bigint, sketch binary, entries array<bigint>"
    return stored(map_batches(docs.select("text"), make, schema))


def _alike_in_sketch(pairs: DataFrame, sets: DataFrame, s: JoinSettings) -> DataFrame:
    """The pairs of keys ``a``, ``b`` without those whose sketches differ too much for similar sets."""

    def make():
        def each(batch: pa.RecordBatch):
            differ = map(least_difference, batch["of_a"].to_pylist(), batch["of_b"].to_pylist())
            both = batch["n"].to_pylist()
            keep = pa.array([100 * (n - d) >= s.percent * (n + d) for n, d in zip(both, differ)], pa.bool_())
            yield {name: batch[name].filter(keep) for name in ("a", "b")}

        return each

    of_a = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("of_a"))
    of_b = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("of_b"))
    both = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "of_a", "of_b")
    return map_batches(both, make, "a bigint, b bigint")


def verified_pairs(
    pairs: DataFrame,
    docs: DataFrame,
    sets: DataFrame,
    s: JoinSettings,
    parts: Callable[[DataFrame], DataFrame] = lambda texts: texts,
) -> DataFrame:
    """Those of the pairs of keys ``a``, ``b`` whose whole sets are similar enough.

    ``sets`` says which ``id`` of ``docs`` holds the text of a ``key``; ``parts`` cuts texts
    into what the keys stand for, if that is not the whole.
    """
    pairs = stored(pairs)
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    ids = stored(sets.join(wanted, "key").groupBy("key").agg(F.min("id").alias("id")).select("id").distinct())

    def make():
        hasher = WordHasher()

        def each(batch: pa.RecordBatch):
            keys = [set_key(hasher.shingles(text, s.words)) for text in byte_list(batch["text"])]
            yield {"text": batch["text"], "key": keys}

        return each

    # Texts travel rather than their sets: hashes don't compress, and take more room.
    texts = parts(docs.join(small(ids), "id", "left_semi").select("text"))
    texts = map_batches(texts, make, "key bigint", ["text"]).join(wanted, "key", "left_semi")
    texts = stored(texts.dropDuplicates(["key"]))

    def compare():
        hasher = WordHasher()

        def each(batch: pa.RecordBatch):
            sets, keep = {}, []

            def tokens(key: int, text: bytes) -> np.ndarray:
                if key not in sets:
                    sets[key] = hasher.shingles(text, s.words)
                return sets[key]

            a, b = batch["a"].to_pylist(), batch["b"].to_pylist()
            for x, y in zip(map(tokens, a, byte_list(batch["of_a"])), map(tokens, b, byte_list(batch["of_b"]))):
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[place] == x).sum())
                keep.append(100 * shared >= s.percent * (len(x) + len(y) - shared))
            mask = pa.array(keep, pa.bool_())
            yield {name: batch[name].filter(mask) for name in ("a", "b")}

        return each

    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("of_a")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("text").alias("of_b")), "b"
    )
    links = stored(map_batches(both.select("a", "b", "of_a", "of_b"), compare, "a bigint, b bigint", rows=500))
    discard(pairs, ids, texts)
    return links


def join_similar_texts(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of similar texts that every row of ``docs`` belongs to.

    Returns the id, ``n_shingles`` (size of its set) and ``component_id`` (the least id
    reachable over links, its own included). Two texts link when their sets'
    Jaccard similarity is at least ``settings.percent``. NULL, empty and wordless
    texts link with nothing; so do rows with a NULL id, whose component is NULL.
    Repeated rows stay repeated; other columns are left out.
    """
    s = settings
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets, shared_runs = _text_sets(plain, s)
    often = shared_runs.groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") > s.frequent)
    rows = often.orderBy(F.desc("n"), "run").limit(s.most_frequent_runs).select("run").toPandas()
    frequent = np.sort(rows["run"].to_numpy(dtype=np.int64).view(np.uint64))
    index = _index(plain, frequent, s)

    members = stored(index.drop("entries").dropDuplicates(["key"]))
    # Dealt before they are grouped: few repeat within a task, and low and high take more room than a key.
    entries = index.select(F.explode("entries").alias("entry"), "key").repartition("entry")
    common = entries.groupBy("entry").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    found = stored(entries.join(common, "entry", "left_semi").distinct())
    discard(index)
    # The most that two texts found together can overlap: not in the rare prefix runs
    # that one has to itself, nor, if only frequent runs bring them together, in any
    # of its rare ones. (If they share a rare run too, its entry finds them.) This holds
    # for the text whose prefix ends first; runs of the other's prefix may come later in it.
    # It holds for both if the ends are equal, as where both prefixes have all rare runs.
    is_rare = F.col("entry") % 2 == 0
    bounds = found.groupBy("key").agg(F.count_if(is_rare).alias("shared")).join(members.drop("sketch"), "key")
    alone = F.when(is_rare, F.col("rare") - F.col("shared")).otherwise(F.col("rare"))
    index = stored(found.join(bounds, "key").select("entry", "key", "n", "end", (F.col("n") - alone).alias("most")))
    discard(found)

    def possible(x: str, y: str) -> Column:
        of_x, of_y, first, second = (F.col(f"{t}.{name}") for name in ("most", "end") for t in (x, y))
        most = F.when(first < second, of_x).when(first > second, of_y).otherwise(F.least(of_x, of_y))
        return similar_enough(F.least(most, f"{x}.n", f"{y}.n"), F.col(f"{x}.n"), F.col(f"{y}.n"), s.percent)

    hubs = index.groupBy("entry").agg(F.min(F.struct((F.col("n") - F.col("most")).alias("own"), "key", "n", "end", "most")).alias("hub"))
    hubs = stored(hubs.select("entry", "hub.key", "hub.n", "hub.end", "hub.most"))
    to_hub = (
        index.alias("x")
        .join(hubs.alias("h"), F.col("x.entry") == F.col("h.entry"))
        .filter((F.col("x.key") != F.col("h.key")) & possible("x", "h"))
        .select(F.least("x.key", "h.key").alias("a"), F.greatest("x.key", "h.key").alias("b"))
        .distinct()
    )
    links = verified_pairs(_alike_in_sketch(to_hub, members, s), plain, sets, s)
    labels = connected_components(links)

    def labelled(df: DataFrame, name: str) -> DataFrame:
        found = df.join(labels, "key", "left")
        return found.withColumn(name, F.coalesce("component", "key")).drop("component")

    # Between texts that their hub has not joined, every possible pair is tried.
    parts = labelled(index, "part").join(
        labelled(hubs, "hub_part").select("entry", "hub_part", F.col("key").alias("hub")), "entry"
    )
    parts = stored(parts)
    discard(index, hubs)
    apart = parts.filter(F.col("part") != F.col("hub_part"))
    rest = (
        apart.alias("x")
        .join(parts.alias("y"), F.col("x.entry") == F.col("y.entry"))
        .filter(
            (F.col("x.part") != F.col("y.part"))
            & (F.col("y.key") != F.col("y.hub"))
            & ((F.col("y.part") == F.col("y.hub_part")) | (F.col("x.key") < F.col("y.key")))
            & possible("x", "y")
        )
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
        .distinct()
    )
    more = verified_pairs(_alike_in_sketch(rest, members, s), plain, sets, s)
    discard(parts, members)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    sets = labelled(sets, "part")
    least = sets.filter(F.col("n") > 0).groupBy("part").agg(F.min("id").alias("least"))
    return sets.join(least, "part", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("least")).otherwise(F.col("id")).alias("component_id"),
    )


def keep_one_of_each_group(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row, that of the least id, of each group of similar texts.
    Texts without words, and rows with a NULL id, stay."""
    groups = stored(join_similar_texts(docs, settings, id_col, text_col))
    others = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = docs.join(small(others), id_col, "left_anti").select(*docs.columns)
    again = groups.filter(F.col("n_shingles") > 0).groupBy(id_col).count().filter("count > 1").select(id_col)
    if again.isEmpty():
        return kept
    # Ids should be unique; where rows repeat one, the first of them stays.
    repeated = kept.join(small(again), id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(small(again), id_col, "left_anti").select(*docs.columns).unionByName(repeated)
