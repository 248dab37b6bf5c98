"""Conversation trie, fill-in-middle and packing against brute-force versions.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnhouse.llm.conversation_trie import build_trie
from churnhouse.llm.fill_in_middle import Middles, fill_in_middle, original_text
from churnhouse.llm.packing import Places, pack_documents, packed_sequences
from churnhouse.llm.rank_encoding import RankEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0 if kids[node] else 1, 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for kid in kids[node]:
            more = below(kid)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        rows.append(
            (min(convs), len(node), parent, len(convs), len(kids[node]), *below(node), sha(",".join(map(str, ends))))
        )
    return sorted(rows)


def test_conversation_trie_matches_brute_force(spark):
    rng = random.Random(5)
    turns = [("user", "hi  there\n"), ("user", ""), ("system", "a b c"), ("user", "a b c"), ("assistant", "é 日本 x")]
    paths = {c: [turns[min(rng.randrange(9), 4)] for _ in range(rng.choice([0, 1, 2, 3, 7]))] for c in range(1, 400)}
    # A third of all conversations are copies of one; one is very long.
    paths |= {c: [turns[0], turns[2], turns[4]] for c in range(400, 600)} | {9: [turns[3]] * 300}
    rows = [
        (c, None if at == 0 and c % 2 else at, role, text or None)
        for c, path in paths.items()
        for at, (role, text) in enumerate(path)
    ]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, path int")
    everyone = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    got = build_trie(table, everyone, shard_turns=100).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, got)) == brute_trie(paths)


def test_conversation_trie_of_odd_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert build_trie(spark.createDataFrame([], schema)).collect() == []
    odd = [(None, 1, "user", "x"), (1, 1, None, None), (1, 1, None, None), (2, None, "", "")]
    got = sorted((r.depth, r.conv_id, r.n_convs) for r in build_trie(spark.createDataFrame(odd, schema)).collect())
    assert got == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]


def brute_middle(doc_id, text, seed=1, plain=10, turned=20):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    n, digest = len(units), sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return (doc_id, n, "plain", None, None, text or "")
    if h[3] % 100 < turned:
        return (doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_middles_match_brute_force(spark):
    rng = random.Random(7)
    letters = ["a", "Z", "q", "[", "`", "{", "@", " ", "\n", "é", "ß", "日", "😀", "\x00", "word", "<", "<P>"[:2], "0"]
    rows = [(i, "".join(rng.choices(letters, k=rng.randrange(40)))) for i in range(3000)]
    rows += [(None, "some text"), (5000, None), (5001, ""), (5002, "a <S> b"), (5003, "x y é" * 50_000), (5003, "x y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("id", F.lit(1)).withColumn("form", F.lit(2))
    done = fill_in_middle(docs).withColumn("restored", original_text(F.col("text"), F.col("form")))
    got = done.select("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text", "restored").collect()
    want = [(*brute_middle(*row), row[1] or "") for row in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert fill_in_middle(docs.limit(0)).collect() == []
    always = fill_in_middle(docs, Middles(seed=3, plain=0, suffix_first=100)).filter("doc_id = 5003")
    assert {r.form for r in always.collect()} == {"spm"}


def test_packed_documents_hold_every_id_once(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["one", "two", "étude", "x9"], k=rng.choice([0, 3, 40, 41, 300]))) for _ in range(300)]
    rows = [*enumerate(texts), (None, None), (7, "again"), (900, "long " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("length", F.lit("x"))
    window = 64
    pieces = pack_documents(docs.repartition(5), TOKENIZER, window).collect()
    library = Tokenizer.from_file(TOKENIZER)
    want = sorted(
        (i if i is not None else -1, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows
    )
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_doc[(p.doc_id if p.doc_id is not None else -1, p.doc_tokens)].append(p)
        by_sequence[p.sequence_id].append(p)
    got = []
    for (doc_id, tokens), parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        got.append((doc_id, [i for p in parts for i in p.ids]))
        assert len(got[-1][1]) == tokens
    assert sorted(got) == want
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        filled = np.cumsum([0, *(p.length for p in parts)])
        assert [p.offset for p in parts] == filled[:-1].tolist() and filled[-1] <= window
        padding += window - filled[-1]
    assert padding < window
    whole = packed_sequences(spark.createDataFrame(pieces), window).collect()
    assert len(whole) == len(by_sequence)
    assert all(len(r.ids) == window or len(r.ids) & (len(r.ids) - 1) == 0 for r in whole)
    assert pack_documents(docs.limit(0), TOKENIZER).collect() == []


@pytest.mark.parametrize("shape", ["even", "one length", "few"])
def test_remainders_are_packed_with_few_cuts(shape):
    rng = np.random.default_rng(3)
    histogram = np.zeros(1025, dtype=np.int64)
    if shape == "even":
        histogram[1:1024] = rng.poisson(500, 1023)
    elif shape == "one length":
        histogram[600] = 1_000_003
    else:
        histogram[rng.integers(1, 1024, 40)] += 1
    places = Places(histogram, 5, 1024)
    lengths = np.repeat(np.arange(1025), np.minimum(histogram, 1000))
    ranks = np.concatenate([np.arange(min(n, 1000)) for n in histogram])
    at = places.find(lengths, ranks)
    cut = (at % 1024 + lengths > 1024).mean()
    assert at.min() >= 5 * 1024
    assert cut < {"even": 0.02, "one length": 0.7, "few": 0.7}[shape]
    if shape != "one length":
        order = np.argsort(at)
        assert (at[order][1:] == (at + lengths)[order][:-1]).all()


def test_rank_encoder_gives_the_librarys_ids():
    rng = random.Random(11)
    signs = ["a", "'s", " ", "  ", "\n", "é", "日", "😀", "1", "²", "\u00a0", "\u3000", "\x00", "<|endoftext|>", ".", "e\u0301"]
    texts = ["", "x" * 50_000, " " * 3000, *("".join(rng.choices(signs, k=30)) for _ in range(3000))]
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = RankEncoder(file.read())
    library = Tokenizer.from_file(TOKENIZER)
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want
