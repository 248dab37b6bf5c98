"""Byte-pair encoding of whole texts by a merge-rank library, for jobs that need ids quickly.

It gives the ids of `bpe.BpeTransducer` at about three times its speed, but holds each text's
output at once.
"""

from __future__ import annotations

import json

import tiktoken

from churnhouse.llm.batches import KEPT
from churnhouse.llm.bpe import byte_alphabet

#: How byte-level vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RankEncoder:
    """Encodes texts by a tokenizer file's content, whose token ids rise in merge order."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        specials = {token["content"]: token["id"] for token in content["added_tokens"]}
        byte_of = {character: byte for byte, character in enumerate(byte_alphabet())}
        ranks = {
            bytes(byte_of[c] for c in token): number
            for token, number in content["model"]["vocab"].items()
            if token not in specials
        }
        self._encoding = tiktoken.Encoding(
            "from-file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=specials
        )

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def rank_encoder(tokenizer_json: str) -> RankEncoder:
    """One encoder for all tasks of a worker process."""
    return KEPT.get("ranks " + tokenizer_json, lambda _: RankEncoder(tokenizer_json))
