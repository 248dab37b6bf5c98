"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Patterns and checks (ranges, digit counts, the Luhn sum) find the entities that
stand on their own. A skip-chain conditional random field then finds the other
mentions: within a document, neighbouring candidates are linked in a chain, and
distant ones are linked when they repeat or resemble each other (the same last
digits, an address's user name). Linked tokens share a potential that favours
equal labels, so a phone number written once in full also marks its shorter
spelling pages later. Labels follow from loopy message passing; what the
patterns found is held fixed. A token that resembles no entity is left alone.

The potentials are learned from the corpus itself, with the patterns' verdicts
as labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import map_batches, text_list, whole_rows, with_text

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

_WORTH_READING = re.compile(r"[0-9@]")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number can only start where no digit stands before it, which keeps long
# runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]{5,}+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Entities that patterns and checks find, by start and kind."""
    if not _WORTH_READING.search(text):
        return []
    found: list[Span] = []
    end = 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _USER:
            start -= 1
        if start < m.start():
            found.append((start, 0, end := m.end()))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass
class Graph:
    """The candidates of one text and their links."""

    spans: list[Span]
    shapes: np.ndarray
    labels: np.ndarray  # what the patterns say
    chain: np.ndarray  # pairs of neighbours
    skip: np.ndarray  # pairs of repeated or similar tokens


def _shape(token: str) -> int:
    """One of 12 shapes: how many digits, and whether there is an @ or a letter."""
    digits = len(_NOT_DIGIT.sub("", token))
    return int(np.searchsorted((1, 7, 10, 14, 20), digits, "right")) + 6 * any(c == "@" or c.isalpha() for c in token)


def candidates(text: str, base: list[Span]) -> Graph:
    """All tokens that could be entities, linked to neighbours and look-alikes."""
    taken = [(start, end) for start, _, end in base]
    users = {text[start:end].split("@")[0].lower() for start, kind, end in base if kind == 0}
    users = {u for u in users if len(u) >= 5 and not u.isalpha()}
    others = [m.span() for m in _NUMBER.finditer(text)]
    if users:
        others += [m.span() for m in _NAME.finditer(text) if m[0].lower().rstrip(".") in users]
    nodes = list(base)
    at = 0
    last_end = 0
    for start, end in sorted(others):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last_end and (at == len(taken) or taken[at][0] >= end):
            nodes.append((start, NONE, end))
            last_end = end
    nodes.sort()
    seen: dict[str, int] = {}
    skip = []
    for i, (start, _, end) in enumerate(nodes):
        token = text[start:end]
        digits = _NOT_DIGIT.sub("", token)
        user = token.split("@")[0].lower().rstrip(".")
        for key in {digits[-7:] if len(digits) >= 7 else "", user if user in users else ""} - {""}:
            # To the last one like it: n alike tokens take n - 1 links.
            if key in seen:
                skip.append((seen[key], i))
            seen[key] = i
    return Graph(
        nodes,
        np.array([_shape(text[s:e]) for s, _, e in nodes], dtype=int),
        np.array([k for _, k, _ in nodes], dtype=int),
        np.array([(i, i + 1) for i in range(len(nodes) - 1)], dtype=int).reshape(-1, 2),
        np.array(skip, dtype=int).reshape(-1, 2),
    )


@dataclass
class Potentials:
    """Learned scores: label by shape, and for equal labels at a link's ends."""

    shape: np.ndarray
    chain: float = 0.0
    skip: float = 0.0


def marginals(graph: Graph, potentials: Potentials, rounds: int = 30) -> np.ndarray:
    """Label probabilities of each candidate, by loopy message passing."""
    own = potentials.shape[graph.shapes].copy()
    fixed = graph.labels != NONE
    own[fixed] = -50.0
    own[fixed, graph.labels[fixed]] = 0.0
    links = np.concatenate([graph.chain, graph.skip])
    equal = np.expm1(np.repeat([potentials.chain, potentials.skip], [len(graph.chain), len(graph.skip)]))
    sender, receiver = np.concatenate([links, links[:, ::-1]]).T
    equal = np.concatenate([equal, equal])[:, None]
    back = np.roll(np.arange(2 * len(links)), len(links))
    messages = np.zeros((2 * len(links), NONE + 1))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, receiver, messages)
        sent = np.exp(_normal(belief[sender] - messages[back]))
        new = np.log1p(equal * sent)
        change = np.abs(new - messages).max(initial=0)
        messages = (new + messages) / 2
        if change < 1e-4:
            break
    belief = own.copy()
    np.add.at(belief, receiver, messages)
    return np.exp(_normal(belief))


def _normal(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def entity_spans(text: str, potentials: Potentials, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
    """The patterns' entities, and these with the field's further mentions."""
    base = pattern_spans(text)
    if not base:
        return base, base
    graph = candidates(text, base)
    if not len(graph.skip) or (graph.labels != NONE).all():
        return base, base
    linked = _reached(graph)
    if not linked.any():
        return base, base
    chance = marginals(graph, potentials)[:, :NONE]
    best = chance.argmax(axis=1)
    more = [
        (graph.spans[i][0], int(best[i]), graph.spans[i][2])
        for i in np.flatnonzero(linked & (chance.max(axis=1) >= sure))
    ]
    return base, sorted(base + more)


def _reached(graph: Graph) -> np.ndarray:
    """Candidates that the patterns missed but that resemble what they found."""
    found = graph.labels != NONE
    reached = found.copy()
    for order in (graph.skip, graph.skip[::-1]):
        for a, b in order:
            reached[a] = reached[b] = reached[a] or reached[b]
    return reached & ~found


def fit_potentials(docs: DataFrame, text_col: str = "text", max_rows: int = 20_000, steps: int = 300) -> Potentials:
    """Learn the potentials by pseudo-likelihood from at most ``max_rows`` texts,
    those with the lowest hashes, labelled by the patterns. A token that the
    patterns missed although it resembles an entity counts as unlabelled."""
    potentials = Potentials(np.zeros((12, NONE + 1)))
    rows = docs.select(F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text"))
    last = rows.select("order").orderBy("order").limit(max_rows).agg(F.max("order")).first()[0]
    if last is None:
        return potentials

    def make():
        def each(batch: pa.RecordBatch):
            seen: Counter = Counter()
            for text in text_list(batch["text"]):
                if base := pattern_spans(text):
                    graph = candidates(text, base)
                    unsure = _reached(graph)
                    near = np.full((2, len(unsure)), -1)  # a linked label of each sort
                    for sort, links in enumerate((graph.chain, graph.skip)):
                        for a, b in links:
                            near[sort, b] = graph.labels[a]
                            near[sort, a] = graph.labels[b]
                    for i in np.flatnonzero(~unsure):
                        seen[int(graph.shapes[i]), int(graph.labels[i]), int(near[0, i]), int(near[1, i])] += 1
            yield {name: [key[k] for key in seen] for k, name in enumerate(("shape", "label", "chain", "skip"))} | {
                "n": list(seen.values())
            }

        return each

    counted = map_batches(rows.filter(F.col("order") <= last), make, "shape int, label int, chain int, skip int, n bigint")
    # At most 12 shapes x 5 labels x 6 x 6 neighbours.
    table = np.array(
        [tuple(r) for r in counted.groupBy("shape", "label", "chain", "skip").agg(F.sum("n")).collect()], dtype=float
    ).reshape(-1, 5)
    if not len(table):
        return potentials
    shape, label, chain, skip = table[:, :4].astype(int).T
    share = table[:, 4] / table[:, 4].sum()
    truth = np.eye(NONE + 1)[label]
    near = [np.where(x[:, None] >= 0, np.eye(NONE + 1)[np.maximum(x, 0)], 0.0) for x in (chain, skip)]
    for _ in range(steps):
        scores = potentials.shape[shape] + potentials.chain * near[0] + potentials.skip * near[1]
        off = (truth - np.exp(_normal(scores))) * share[:, None]
        step = np.zeros_like(potentials.shape)
        np.add.at(step, shape, off)
        potentials.shape += 5 * (step - 1e-4 * potentials.shape)
        potentials.chain += 5 * ((off * near[0]).sum() - 1e-3 * potentials.chain)
        potentials.skip += 5 * ((off * near[1]).sum() - 1e-4 * potentials.skip)
    return potentials


_ENTITIES = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(
    docs: DataFrame, potentials: Potentials, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns the id, ``base`` (what the patterns found), ``spans``
    (these and further mentions; code points, end exclusive) and ``redacted`` (the
    text with ``<KIND>`` in their place). NULL and empty texts hold nothing;
    repeated rows stay repeated; other columns are left out.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_batches(plain, _finder(potentials), f"base {_ENTITIES}, spans {_ENTITIES}, redacted string", ["id"])
    return found.withColumnRenamed("id", id_col)


def redact_personal_data(docs: DataFrame, potentials: Potentials, text_col: str = "text") -> DataFrame:
    """``docs`` with ``<KIND>`` in place of personal data. A NULL text becomes empty."""
    found = find_personal_data(whole_rows(docs, text_col), potentials, "row")
    return with_text(found, F.col("redacted"), docs, text_col)


def _finder(potentials: Potentials):
    def make():
        def each(batch: pa.RecordBatch):
            texts = text_list(batch["text"])
            found = [entity_spans(text, potentials) for text in texts]
            yield {name: batch[name] for name in batch.schema.names} | {
                "base": [_entities(base) for base, _ in found],
                "spans": [_entities(spans) for _, spans in found],
                "redacted": [redact(text, spans) if spans else text for text, (_, spans) in zip(texts, found)],
            }

        return each

    return make


def _entities(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]


def redact(text: str, spans: list[Span]) -> str:
    """The text with each entity, or run of overlapping ones, as ``<KIND>``."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
