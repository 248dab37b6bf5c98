"""Byte-pair encoding and decoding of whole texts as streams.

Encoding is a transducer with bounded lookahead. A byte-pair merge can only be
changed by text to its right through a chain of earlier-ranked merges, each of
which takes the symbol the next one needed. The merge list bounds the length
of such chains, so it yields a number of bytes after which a token can no
longer change (`sufficient_lookahead`). Long runs are encoded in windows: tokens
further than that from the window's end are emitted, the rest is carried over,
and memory stays constant. Short runs, which are nearly all text, are encoded
once and remembered in a bounded table.

Decoding is the reverse state machine: token bytes enter, and characters leave
as soon as they are complete.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnhouse.llm.batches import KEPT, map_batches, text_list

# A single space before a visible character always starts a new run.
_RUN_STARTS = re.compile(r"(?= \S)")
_UNEVEN_SPACE = re.compile(r" (?:\s|$)")
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Words with marks after them, perhaps over several lines, and their pieces.
_PROSE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*(?:\n[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*)*")
_PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,;:!?]+|\n")


def byte_alphabet() -> list[str]:
    """The visible character that stands for each byte in vocabulary files:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes of right context after which no merge decision can change.

    A merge of ``left`` and ``right`` is undone only if an earlier-ranked merge
    takes ``right``, or the last part of it, for itself; that merge in turn
    depends on its own right side. The bound is the longest such chain.
    """
    last_part: dict[str, str] = {}
    reach: dict[str, int] = {}  # by left symbol: bytes that merges taking it can depend on
    most = 0
    for left, right in merges:
        far, part = 0, right
        while part:
            far = max(far, reach.get(part, 0))
            part = last_part.get(part, "")
        far += len(right)
        reach[left] = max(reach.get(left, 0), far)
        last_part.setdefault(left + right, right)
        most = max(most, far)
    return most


class BpeTransducer:
    """Encodes texts to token ids and decodes them, by a tokenizer file's content."""

    #: Entries that the tables of remembered runs hold before they start anew.
    REMEMBERED = 300_000
    LONGEST_REMEMBERED = 64

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        self.window = max(4096, 4 * self.lookahead)
        self._specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")") if self._specials else None
        alphabet = byte_alphabet()
        self._visible = {b: c for b, c in enumerate(alphabet) if chr(b) != c}
        byte_of = {c: b for b, c in enumerate(alphabet)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._bytes[number] = (
                token.encode() if token in self._specials else bytes(byte_of[c] for c in token)
            )
        self._runs = _Remembered(self._encode_run)
        self._spaced = _Remembered(lambda run: self._encode_run(" " + run))

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if self._special and self._special.search(text):
            return b"".join(
                self._specials[part].to_bytes(4, "little") if part in self._specials else self._encode_plain(part)
                for part in self._special.split(text)
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if _UNEVEN_SPACE.search(text):
            return b"".join(map(self._runs.__getitem__, _RUN_STARTS.split(text)))
        first, *rest = text.split(" ")
        return (self._runs[first] if first else b"") + b"".join(map(self._spaced.__getitem__, rest))

    def _encode_run(self, run: str) -> bytes:
        if _WORD.fullmatch(run):
            plain = run.replace(" ", self._visible[32]) if run.isascii() else None
            pieces = [plain or run.encode().decode("latin-1").translate(self._visible)]
        elif len(run) > 1 and _PROSE.fullmatch(run):
            word, *more = _PIECE.findall(run)
            head = self._spaced[word[1:]] if word[0] == " " else self._runs[word]
            return head + b"".join(map(self._runs.__getitem__, more))
        else:
            pieces = [piece for piece, _ in self._split(run)]
        if len(run) <= self.window:
            ids = [token.id for piece in pieces for token in self._model.tokenize(piece)]
        else:
            ids = [i for piece in pieces for i in self._stream(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stream(self, piece: str) -> Iterator[int]:
        """Token ids of one piece, each emitted once later text can't change it."""
        start = 0
        while len(piece) - start > self.window:
            end = start + self.window
            for token in self._model.tokenize(piece[start:end]):
                if start + len(token.value) > end - self.lookahead:
                    break
                yield token.id
                start += len(token.value)
        for token in self._model.tokenize(piece[start:]):
            yield token.id

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of token ids, in parts; bytes that form no character become
        replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while part := b"".join(self._bytes[i] for _, i in zip(range(65536), ids)):
            yield machine.decode(part)
        yield machine.decode(b"", True)


class _Remembered(dict):
    """Encoded runs by text; starts anew when full, so its memory is bounded."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, run: str) -> bytes:
        out = self._encode(run)
        if len(run) <= BpeTransducer.LONGEST_REMEMBERED:
            if len(self) >= BpeTransducer.REMEMBERED:
                self.clear()
            self[run] = out
        return out


def transducer(tokenizer_json: str) -> BpeTransducer:
    """One transducer for all tasks of a worker process."""
    return KEPT.get(tokenizer_json, BpeTransducer)


def load_tokenizer(spark, tokenizer_path: str):
    """The tokenizer file's content, shared with every executor."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (token ids, array of int) of every row of ``docs``.

    Texts that spell a special token yield that token. NULL and empty texts
    have no tokens. Repeated rows stay repeated; other columns are left out.
    """
    shared = load_tokenizer(docs.sparkSession, tokenizer_path)

    def make():
        encoder = transducer(shared.value)

        def each(batch: pa.RecordBatch):
            encoded = [encoder.encode(text) for text in text_list(batch["text"])]
            offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32))
            yield {"id": batch["id"], "ids": pa.ListArray.from_arrays(pa.array(offsets), ids)}

        return each

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(plain, make, "ids array<int>", ["id"]).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id, ``ids`` and the ``text`` they spell, for every row of ``encoded``.
    NULL and empty arrays spell the empty text."""
    shared = load_tokenizer(encoded.sparkSession, tokenizer_path)

    def make():
        decoder = transducer(shared.value)

        def each(batch: pa.RecordBatch):
            lists = batch["ids"]
            texts = ["".join(decoder.decode(ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in lists]
            yield {"id": batch["id"], "ids": lists, "text": texts}

        return each

    plain = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return map_batches(plain, make, "ids array<int>, text string", ["id"]).withColumnRenamed("id", id_col)
