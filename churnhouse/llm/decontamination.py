"""Removing benchmark passages from training texts.

The benchmark items, normalised to lower-case words, form one generalised
suffix automaton: a graph whose paths are exactly the word sequences that
occur in some item. Training texts stream through it word by word. After each
word the automaton knows the longest sequence ending there that some item
contains, so a passage of ``window`` or more shared words is seen the moment
it completes, wherever it starts. Items shorter than a window count when they
occur whole.

The automaton is broadcast. Its size is bounded: items are taken in blocks of
at most ``block_words`` words, and the texts pass each block in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import map_batches, whole_rows, with_text
from churnhouse.session import materialize

# Lower-cases A-Z, keeps digits, letters and every byte of a non-ASCII
# character, and turns all other ASCII characters into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def words_of(data: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return data.translate(_WORD_BYTES).split()


class PhraseAutomaton:
    """A generalised suffix automaton over item words.

    State ``s`` stands for the word sequences with the same occurrences;
    ``length[s]`` is the longest of them and ``link[s]`` the state of the
    longest suffix with more occurrences.
    """

    def __init__(self, window: int):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.vocabulary: dict[bytes, int] = {}
        self.window_items: dict[int, set[str]] = {}
        self.short_items: dict[int, list[tuple[int, str]]] = {}
        self._items: list[tuple[str, list[int]]] = []

    def add(self, item: str, words: list[bytes]) -> None:
        if not words:
            return
        ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        last = 0
        for word in ids:
            last = self._extend(last, word)
        self._items.append((item, ids))

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of ``parent``'s longest sequence followed by ``word``,
        split off from a state that also holds longer ones."""
        target = self.step[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        part = self._state(self.length[parent] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = part
        while parent != -1 and self.step[parent].get(word) == target:
            self.step[parent][word] = part
            parent = self.link[parent]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def finish(self) -> PhraseAutomaton:
        """Note which items each window state and each whole short item name."""
        for item, ids in self._items:
            state = 0
            for at, word in enumerate(ids):
                state = self.step[state][word]
                if at + 1 >= self.window:
                    self.window_items.setdefault(self._window_state(state), set()).add(item)
            if len(ids) < self.window:
                self.short_items.setdefault(state, []).append((len(ids), item))
        by_length = sorted(range(1, len(self.step)), key=self.length.__getitem__)
        for state in by_length if self.short_items else []:
            if above := self.short_items.get(self.link[state]):
                self.short_items[state] = self.short_items.get(state, []) + above
        self._items = []
        return self

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [first, end) word ranges inside item windows, and the items."""
        step, link, length, window = self.step, self.link, self.length, self.window
        spans: list[list[int]] = []
        states: set[int] = set()
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = matched = 0
                continue
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word not in step[state]:
                continue
            state = step[state][word]
            matched += 1
            reach = 0
            if matched >= window:
                reach = window
                states.add(self._window_state(state))
            if short := self.short_items.get(state):
                for size, item in short:
                    if size <= matched:
                        reach = max(reach, size)
                        items.add(item)
            if reach:
                first = at + 1 - reach
                while spans and spans[-1][0] >= first:
                    spans.pop()
                if spans and spans[-1][1] >= first:
                    spans[-1][1] = at + 1
                else:
                    spans.append([first, at + 1])
        for found in states:
            items |= self.window_items[found]
        return spans, items


def automata(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int) -> Iterator[PhraseAutomaton]:
    """Automata over blocks of items, none above ``block_words`` words. An item
    above that is cut into parts that overlap by a window less one word."""
    block, size = PhraseAutomaton(window), 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).distinct()
    for item, data in rows.toLocalIterator():
        words = words_of(bytes(data or b""))
        starts = range(0, max(1, len(words) - window + 1), block_words - window + 1)
        for part in (words[s : s + block_words] for s in starts):
            if size and size + len(part) > block_words:
                yield block.finish()
                block, size = PhraseAutomaton(window), 0
            block.add(item or "", part)
            size += len(part)
    yield block.finish()


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_words: int = 200_000,
) -> DataFrame:
    """Where benchmark windows occur in each text.

    Returns one row per row of ``docs``: the id, ``n_words``, ``spans`` (merged
    [first, end) word ranges inside an occurring window) and ``items`` (ids, as
    sorted strings, of items with an occurring window). NULL and empty texts
    have no words; items without words never occur; repeated rows are each
    reported; equal item ids count once and a NULL item id reads as ''. Other
    columns of either table are ignored.
    """
    found = _scanned(docs, benchmark, id_col, text_col, item_col, item_text_col, window, block_words, cut=False)
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_words: int = 200_000,
    most_covered: float = 0.5,
) -> DataFrame:
    """``docs`` with the words of benchmark windows cut out of their texts, and without
    the rows of which more than ``most_covered`` is such words. Other rows are left
    as they are."""
    rows = whole_rows(docs, text_col)
    found = _scanned(rows, benchmark, "row", "text", item_col, item_text_col, window, block_words, cut=True)
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s[1] - s[0])
    kept = found.filter(hit <= most_covered * F.col("n_words")).withColumnRenamed("id", "row")
    return with_text(kept, F.col("text"), docs, text_col)


def _scanned(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    item_col: str,
    item_text_col: str,
    window: int,
    block_words: int,
    cut: bool,
) -> DataFrame:
    """``id``, ``text``, ``n_words``, ``spans`` and ``items``; with ``cut`` the texts lack the spans."""
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.expr("array()").cast("array<array<int>>").alias("spans"),
        F.expr("array()").cast("array<string>").alias("items"),
    )
    schema = "text string, n_words bigint, spans array<array<int>>, items array<string>"
    blocks = automata(benchmark, item_col, item_text_col, window, block_words)
    block = next(blocks)
    while block:
        following = next(blocks, None)
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = map_batches(found, _scanner(shared, cut and not following), schema, ["id"])
        if following:
            # One automaton at a time: this one has then done its work.
            found = materialize(found)
            shared.unpersist()
        block = following
    return found


def _scanner(shared, cut: bool):
    def make():
        automaton = shared.value

        def each(batch: pa.RecordBatch):
            counts, spans, items = [], batch["spans"].to_pylist(), batch["items"].to_pylist()
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for row, data in enumerate(texts):
                data = data or b""
                words = words_of(data)
                counts.append(len(words))
                hit, named = automaton.scan(words)
                if hit:
                    spans[row] = merged(spans[row] + hit)
                    items[row] = sorted({*items[row], *named})
                if cut and spans[row]:
                    texts[row] = cut_words(data, spans[row])
            text = pa.array(texts, pa.binary()).cast(pa.string()) if cut else batch["text"]
            yield {"id": batch["id"], "text": text, "n_words": counts, "spans": spans, "items": items}

        return each

    return make


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and out[-1][1] >= first:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def cut_words(data: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the given ranges and what lies between them."""
    places = [m.span() for m in _WORD.finditer(data.translate(_WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]])
