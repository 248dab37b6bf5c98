"""Rearranging texts so that a model learns to fill in their middle.

A text is cut in three at unit borders, where a unit is a run of letters A-Z or any
other single character. The cuts are found without splitting the text: its UTF-8
bytes are viewed eight at a time as 64-bit words, arithmetic on a word marks all of its
bytes that end a unit, counts per word are summed up, and the k-th unit's end is
found by a search in these sums and then inside one word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import map_batches, text_list


def _lanes(byte: int) -> np.uint64:
    """A word with ``byte`` in each of its eight places."""
    return np.uint64(byte * 0x0101010101010101)


_TOP = _lanes(0x80)


@dataclass(frozen=True)
class Middles:
    """How texts are rearranged.

    The cuts and the form of a text follow from ``seed`` and its id alone, so a repeated
    run gives the same result.
    """

    seed: int = 1
    #: Percent of texts left as they are.
    plain: int = 10
    #: Percent of the others that begin with the suffix.
    suffix_first: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


class Marks:
    """Marked bytes of a buffer, each the top bit of its byte in a 64-bit word."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def count(self, at: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The place behind the marked byte of each number, counted from 1."""
        word = np.searchsorted(self._before, number) - 1
        inside = (number - self._before[word]).astype(np.uint64)
        # Each byte of `running` counts the marks up to it.
        running = (self._words[word] >> np.uint64(7)) * _lanes(1)
        reached = ((running | _TOP) - inside * _lanes(1)) & _TOP
        return 8 * word + 9 - np.bitwise_count(reached)


def unit_and_character_marks(data: bytes, ends: np.ndarray) -> tuple[Marks, Marks]:
    """The last bytes of all units, and the first bytes of all characters, of texts that
    lie one behind the other in ``data`` and end at ``ends``."""
    # A spare word, so that places at the very end can be looked up.
    words = np.frombuffer(data + bytes(16 - len(data) % 8), dtype="<u8")
    low = (words | _lanes(0x20)) & _lanes(0x7F)
    letter = (low + _lanes(0x80 - ord("a"))) & ~(low + _lanes(0x80 - ord("z") - 1)) & ~words & _TOP
    inner = words & ~(words << np.uint64(1)) & _TOP

    def following(marks: np.ndarray) -> np.ndarray:
        return (marks >> np.uint64(8)) | (np.append(marks[1:], np.uint64(0)) << np.uint64(56))

    units = (letter & ~following(letter)) | (~letter & ~following(inner) & _TOP)
    units.view(np.uint8)[ends[ends > 0] - 1] = 0x80
    return Marks(units), Marks(~inner & _TOP)


def fill_in_middle(
    docs: DataFrame, middles: Middles = Middles(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and the rearranged ``text`` of every row of ``docs``, with ``n_units``,
    ``form``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for texts left as they are: some by chance, and all that are NULL or empty or
    spell one of the marks. Plain texts have NULL lengths. A NULL id counts as
    an empty one. Repeated rows are treated alike; other columns are left out.
    """
    marks = [m.encode() for m in middles.marks]
    digest = F.sha2(F.concat_ws(":", F.lit(str(middles.seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chances = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint").alias(f"chance_{i}") for i in range(4)]

    def make():
        def each(batch: pa.RecordBatch):
            texts = [text.encode() for text in text_list(batch["text"])]
            ends = np.cumsum([len(t) for t in texts])
            starts = ends - [len(t) for t in texts]
            units, characters = unit_and_character_marks(b"".join(texts), ends)
            before = units.count(starts)
            n = units.count(ends) - before
            one, two, plain, order = (batch[f"chance_{i}"].to_numpy() for i in range(4))
            cuts = np.sort([one % (n + 1), two % (n + 1)], axis=0)
            first, second = (np.where(cut > 0, units.after(np.maximum(before + cut, 1)), starts) for cut in cuts)
            prefix_chars = characters.count(first) - characters.count(starts)
            middle_chars = characters.count(second) - characters.count(first)

            out, forms = [], []
            for text, a, b, by_chance, turned in zip(
                texts,
                (first - starts).tolist(),
                (second - starts).tolist(),
                (plain % 100 >= 100 - middles.plain).tolist(),
                (order % 100 < middles.suffix_first).tolist(),
            ):
                if by_chance or not text or any(mark in text for mark in marks):
                    forms.append("plain")
                    out.append(text)
                    continue
                prefix, suffix, middle = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
                forms.append("spm" if turned else "psm")
                out.append((suffix + prefix if turned else prefix + suffix) + middle)
            is_plain = np.array([form == "plain" for form in forms], dtype=bool)
            yield {
                "id": batch["id"],
                "n_units": n,
                "form": forms,
                "prefix_chars": pa.array(prefix_chars, mask=is_plain),
                "middle_chars": pa.array(middle_chars, mask=is_plain),
                "text": out,
            }

        return each

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *chances)
    schema = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, text string"
    return map_batches(rows, make, schema, ["id"], rows=500).withColumnRenamed("id", id_col)


def original_text(text: Column, form: Column, middles: Middles = Middles()) -> Column:
    """The text as it was before ``fill_in_middle``."""
    # Each mark occurs once, so the parts between marks are the pieces in their order.
    parts = F.split(text, "|".join(rf"\Q{mark}\E" for mark in middles.marks))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
