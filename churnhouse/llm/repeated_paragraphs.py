"""Finding and removing paragraphs that repeat across a corpus.

Each paragraph gets a MinHash signature over its word runs, cut into bands. Equal
bands make paragraphs candidates; the number of bands is tuned so that almost
no pair of the wanted similarity is missed. Candidates are verified by their
exact Jaccard similarity. Components of verified links are clusters; each
keeps its first paragraph.

In a bucket of colliding paragraphs everyone is compared with a few hubs first, not with
everyone, so large groups of copies cost what their paragraphs do. Where that leaves
paragraphs of a bucket apart that have not been compared, an exact join settles them.

Paragraphs are whole lines. Passages that repeat word for word inside long lines, or over several
short ones, are found by `repeated_passages` and reported beside them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import map_batches, small, stored, text_list
from churnhouse.llm.components import connected_components
from churnhouse.llm.hashing import WordHasher, mixed, set_key
from churnhouse.llm.repeated_passages import repeated_passages
from churnhouse.llm.similar_texts import JoinSettings, join_similar_texts, verified_pairs
from churnhouse.session import materialize


@dataclass(frozen=True)
class ParagraphSettings:
    #: Shorter paragraphs are left alone.
    least_words: int = 50
    words: int = 5
    percent: int = 80
    #: Chance that a pair at the least similarity becomes a candidate.
    recall: float = 0.998
    rows_per_band: int = 3
    #: Members of each bucket that all others are compared with first.
    hubs: int = 3

    @property
    def bands(self) -> int:
        collide = (self.percent / 100) ** self.rows_per_band
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collide))


def _paragraphs(docs: DataFrame, s: ParagraphSettings) -> DataFrame:
    """Long enough paragraphs: place, set ``key`` and band hashes."""

    def make():
        hasher = WordHasher()
        factors = mixed(np.arange(1, s.bands * s.rows_per_band + 1, dtype=np.uint64)) | np.uint64(1)
        salts = np.arange(s.bands, dtype=np.uint64)

        def each(batch: pa.RecordBatch):
            out: dict[str, list] = {name: [] for name in ("row", "start", "end", "key", "bands")}
            for row, text in zip(batch["row"].to_pylist(), text_list(batch["text"])):
                end = -1
                for line in text.split("\n"):
                    start, end = end + 1, end + 1 + len(line)
                    # Words and the spaces between them take this much at least.
                    if len(line) < 2 * s.least_words - 1 or len(line.encode().split()) < s.least_words:
                        continue
                    tokens = hasher.shingles(line.encode(), s.words)
                    # Tokens are hashes already; a factor each gives them a new order.
                    least = (tokens[:, None] * factors).min(axis=0).reshape(s.bands, -1)
                    bands = mixed(mixed(least).sum(axis=1, dtype=np.uint64) + salts)
                    for name, value in zip(out, (row, start, end, set_key(tokens), bands.view(np.int64))):
                        out[name].append(value)
            yield out

        return each

    return materialize(
        map_batches(docs, make, "row bigint, start int, end int, key bigint, bands array<bigint>")
    )


def _not_compared(entries: DataFrame, hubs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``key`` of every paragraph that shares a bucket with one of another component, where neither is a hub."""
    others = entries.join(hubs.withColumnRenamed("hub", "key"), ["entry", "key"], "left_anti").join(labels, "key", "left")
    others = others.select("entry", "key", F.coalesce("component", "key").alias("part"))
    several = others.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    return stored(others.join(several.select("entry"), "entry").select("key").distinct())


def _links_among(keys: DataFrame, found: DataFrame, plain: DataFrame, s: ParagraphSettings) -> DataFrame:
    """Links ``a``, ``b`` that join all similar paragraphs among ``keys``, whatever their buckets."""
    places = found.join(keys, "key").groupBy("key").agg(F.min(F.struct("row", "start", "end")).alias("at"))
    places = stored(places.select("key", "at.*"))
    line = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    texts = stored(plain.join(small(places), "row").select("key", line.alias("text")).dropDuplicates(["key"]))
    groups = join_similar_texts(texts, JoinSettings(words=s.words, percent=s.percent), "key", "text")
    return groups.filter("key != component_id").select(F.col("component_id").alias("a"), F.col("key").alias("b"))


def find_repeated_paragraphs(
    docs: DataFrame, settings: ParagraphSettings = ParagraphSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Text of at least ``settings.least_words`` words that repeats in ``docs``: paragraphs
    (lines) with a copy or near copy, and passages that occur again word for word.

    Returns the id, ``row`` (names the text, see ``row_name``), ``start`` and ``end`` (code
    points), ``cluster`` and ``removed``: false where the text occurs first, by id and place. A
    paragraph and passages in it may both be returned. NULL, empty and short texts have none.
    Rows equal in id and text are one document; rows with a NULL id come first. Other
    columns are left out.
    """
    s = settings
    plain = docs.select(
        row_name(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    found = _paragraphs(plain, s)
    entries = found.select("key", F.explode("bands").alias("entry")).distinct()
    shared = entries.groupBy("entry").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    entries = materialize(entries.join(shared.select("entry"), "entry"))
    long_enough = F.length("text") >= 2 * s.least_words - 1

    def lines(texts: DataFrame) -> DataFrame:
        return texts.select(F.explode(F.split("text", "\n")).alias("text")).filter(long_enough)

    chosen = [F.min(F.struct(F.xxhash64("key", "entry", F.lit(hub)), "key"))["key"] for hub in range(s.hubs)]
    hubs = entries.groupBy("entry").agg(F.array_distinct(F.array(*chosen)).alias("hubs"))
    hubs = stored(hubs.select("entry", F.explode("hubs").alias("hub")))
    pairs = (
        entries.join(hubs, "entry")
        .filter(F.col("key") != F.col("hub"))
        .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
        .distinct()
    )
    sets, texts = found.select(F.col("row").alias("id"), "key"), plain.select(F.col("row").alias("id"), "text")
    links = verified_pairs(pairs, texts, sets, JoinSettings(words=s.words, percent=s.percent), lines)
    labels = connected_components(links)
    apart = _not_compared(entries, hubs, labels)
    if not apart.isEmpty():
        labels = connected_components(links.union(_links_among(apart, found, plain, s)))

    members = found.join(labels, "key", "left").withColumn("cluster", F.coalesce("component", "key"))
    place = F.struct("id", "row", "start")
    members = members.join(plain.select("row", "id").distinct(), "row")
    first = members.groupBy("cluster").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    repeated = members.join(first.filter("copies > 1"), "cluster")
    columns = ["row", "start", "end", "cluster"]
    paragraphs = repeated.select(*columns, (~place.eqNullSafe(F.col("first"))).alias("removed"))
    passages = repeated_passages(plain, s.least_words).select(*columns, "removed")
    names = plain.select("row", F.col("id").alias(id_col)).distinct()
    return paragraphs.union(passages).join(names, "row").select(id_col, *columns, "removed")


def row_name(id_col: str, text_col: str) -> Column:
    """A number that stands for a document's id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def remove_repeated_paragraphs(
    docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the text that ``find_repeated_paragraphs`` marks removed, which counts for the
    very document it was found in, also where ids repeat or are NULL."""
    spans = repeated.filter("removed").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    text = F.col(text_col)
    # What lies between the spans, which may overlap; the last part goes to the text's end.
    cut = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(
                done["kept"], F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            ).alias("kept"),
            F.greatest(done["at"], span["end"]).alias("at"),
        ),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    named = docs.withColumn("_row", row_name(id_col, text_col)).join(spans.withColumnRenamed("row", "_row"), "_row", "left")
    return named.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(cut)).select(*docs.columns)
