"""The trie of all openings that conversations share.

A conversation is a path of turns, each named by a hash of its role and text. Paths are
sorted and dealt to shards by range. Only a node above the first path of some shard can
have members in two shards; these nodes, the skeleton, are few and are broadcast. Each shard
finishes every other node in one walk over its sorted paths, and gives partial sums for
skeleton nodes, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import stored

#: Bytes that name a turn.
TURN = 16
#: Member ids of a skeleton node that travel in one row.
CHUNK = 20_000
NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
_NUMBERS = ("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "words")
_WALKED = ", ".join(f"{name} bigint" for name in _NUMBERS) + ", ends_sha256 binary, first_end bigint, ends string"


class Skeleton:
    """The trie of some paths. Nodes are numbered from the root, 0, so that a parent has a
    smaller number than its children."""

    def __init__(self, paths: list[bytes]):
        self.links: dict[tuple[int, bytes], int] = {}
        self.parents: list[int | None] = [None]
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN):
                link = (node, path[at : at + TURN])
                if link not in self.links:
                    self.links[link] = len(self.parents)
                    self.parents.append(node)
                node = self.links[link]


class _Open:
    """A node on the current path. ``number`` is set for skeleton nodes."""

    __slots__ = ("number", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "rows")

    def __init__(self, number: int | None, words: int):
        self.number, self.words = number, words
        self.conv_id = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = None
        self.rows = []


class ShardWalk:
    """One walk over the sorted paths of a shard. Memory is bounded by the shard."""

    def __init__(self, skeleton: Skeleton):
        self._links = skeleton.links
        self._open = [_Open(0, 0)]
        self._path = b""
        self._clear()

    def _clear(self) -> None:
        self._columns = {name: array("q") for name in _NUMBERS}
        self._ends: list[tuple[bytes | None, int | None, str | None]] = []

    def add(self, conv_id: int, path: bytes, words: list[int]) -> None:
        shared = _shared_turns(self._path, path)
        while len(self._open) > shared + 1:
            self._close()
        for turn in range(shared, len(path) // TURN):
            above = self._open[-1].number
            link = (above, path[turn * TURN : (turn + 1) * TURN])
            self._open.append(_Open(None if above is None else self._links.get(link), words[turn]))
        self._path = path
        node = self._open[-1]
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        if node.number is None:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                node.ends.update(b",%d" % conv_id)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) == CHUNK:
                self._give_ends(node)

    def _row(self, ends=(None, None, None), **numbers: int | None) -> int:
        for name, column in self._columns.items():
            value = numbers.get(name)
            column.append(-1 if value is None else value)
        self._ends.append(ends)
        return len(self._ends) - 1

    def _give_ends(self, node: _Open) -> None:
        self._row((None, node.ends[0], ",".join(map(str, node.ends))), node=node.number)
        node.ends = None

    def _close(self) -> None:
        depth = len(self._open) - 1
        node = self._open.pop()
        above = self._open[-1] if self._open else None
        if above:
            above.n_convs += node.n_convs
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
        numbers = dict(conv_id=node.conv_id, depth=depth, n_convs=node.n_convs, n_children=node.n_children)
        if node.number is not None:
            if node.ends:
                self._give_ends(node)
            self._row(node=node.number, n_leaves=node.n_leaves, saved=node.saved, words=node.words, **numbers)
            return
        leaves = node.n_leaves or 1
        saved = node.saved + (node.n_convs - 1) * node.words
        ends = (node.ends.digest() if node.ends else None, None, None)
        row = self._row(ends, parent=above.number, n_leaves=leaves, saved=saved, **numbers)
        for child in node.rows:
            self._columns["parent_conv_id"][child] = node.conv_id
        above.n_children += 1
        above.n_leaves += leaves
        above.saved += saved
        if above.number is None:
            above.rows.append(row)

    def finished(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Rows that no open node can change; with ``last``, all that remain."""
        while last and self._open:
            self._close()
        if not self._ends or not last and (len(self._ends) < 10_000 or self._open[-1].number is None):
            return
        columns = {name: pa.array(column, pa.int64()) for name, column in self._columns.items()}
        hashes, firsts, ends = zip(*self._ends)
        self._clear()
        yield pa.RecordBatch.from_pydict(
            columns
            | {
                "ends_sha256": pa.array(hashes, pa.binary()),
                "first_end": pa.array(firsts, pa.int64()),
                "ends": pa.array(ends, pa.string()),
            }
        )


def _shared_turns(a: bytes, b: bytes) -> int:
    shorter = min(len(a), len(b))
    if a[:shorter] == b[:shorter]:
        return shorter // TURN
    return next(at for at in range(0, shorter, TURN) if a[at : at + TURN] != b[at : at + TURN]) // TURN


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (the hashes of its turns in order) and ``words`` (of each turn's text)."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    name = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN))
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"),
        "turn",
        name.alias("name"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True).filter("conv_id is not null")
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), "")).alias("path"),
        F.col("turns.words").alias("words"),
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 250_000) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), from the root without turns to whole conversations.

    ``conversations`` names further ones (``conv_id``), which may have no turns. Returns for
    each node ``conv_id`` (its least member), ``depth``, ``parent_conv_id`` (the parent's
    least member, NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included), ``saved_tokens`` (words that its
    subtree would hold once instead of once per member) and ``ends_sha256`` (of the ids of members
    that end here, ascending and joined by commas).

    Turns are ordered by ``turn``, NULL first, equal ones by a hash of their content. NULL roles
    and texts count as empty; repeated turns stay repeated; rows without a ``conv_id`` belong to
    no conversation. Without conversations there are no nodes. A conversation travels as
    one row of about 20 bytes a turn, never with its texts. The driver holds the skeleton: one
    path for each ``shard_turns`` turns.
    """
    spark = turns.sparkSession
    none = turns.select("conv_id").limit(0)
    paths = stored(conversation_paths(turns, none if conversations is None else conversations))
    total = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, total // shard_turns + 1)
    # Ids split groups of equal conversations.
    dealt = stored(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()))
    firsts = dealt.groupBy("shard").agg(F.min("path").alias("path")).orderBy("shard").collect()
    skeleton = Skeleton([bytes(row.path) for row in firsts])
    shared = spark.sparkContext.broadcast(skeleton)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task may hold several shards; they are still in order, so one walk serves them all.
        shard = ShardWalk(shared.value)
        empty = True
        for batch in batches:
            empty = empty and not len(batch)
            for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "path", "words"))):
                shard.add(*row)
                yield from shard.finished()
        if not empty:
            yield from shard.finished(last=True)

    ordered = dealt.repartition(shards, "shard").sortWithinPartitions("path", "conv_id")
    walked = stored(ordered.select("conv_id", "path", "words").mapInArrow(walk, _WALKED))
    tops = _skeleton_nodes(walked, skeleton)
    known = spark.createDataFrame([(n, row[0]) for n, row in enumerate(tops)], "parent bigint, top_conv_id bigint")
    below = walked.filter("node = -1").join(F.broadcast(known), "parent", "left")
    nothing = F.sha2(F.lit(""), 256)
    local = below.select(
        "conv_id",
        "depth",
        F.coalesce("top_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce(F.lower(F.hex("ends_sha256")), nothing).alias("ends_sha256"),
    )
    return local.unionByName(spark.createDataFrame(tops, NODE))


def _skeleton_nodes(walked: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Rows of all skeleton nodes in the order of their numbers, from the shards' partial sums."""
    partial = walked.filter("node >= 0")
    sums = partial.filter("ends is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("words").alias("words"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    found = {row.node: row.asDict() for row in sums.collect()}
    ends = {row.node: row.ends_sha256 for row in _joined_ends(partial.filter("ends is not null")).collect()}
    nothing = hashlib.sha256().hexdigest()
    # Children come after their parents, so in reverse each node is complete when it is read.
    for number in sorted(found, reverse=True):
        node, parent = found[number], found.get(skeleton.parents[number])
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved"] += (node["n_convs"] - 1) * node["words"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved"] += node["saved"]
    return [
        (
            node["conv_id"],
            node["depth"],
            found[skeleton.parents[number]]["conv_id"] if number else None,
            node["n_convs"],
            node["n_children"],
            node["n_leaves"],
            node["saved"],
            ends.get(number, nothing),
        )
        for number, node in sorted(found.items())
    ]


def _joined_ends(chunks: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` from chunks of ascending ids. A hash is taken in order, so a
    node's chunks pass one task, one after another and without being held."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            for number, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if number == node:
                    digest.update(b"," + ends.encode())
                    continue
                if digest:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = number, hashlib.sha256(ends.encode())
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    ordered = chunks.select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    return ordered.select("node", "ends").mapInArrow(join, "node bigint, ends_sha256 string")
