"""Text operators against brute-force versions, exact round trips and held-out rows.

All texts, addresses, numbers and labels here are made up for the tests.
"""

import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnhouse.llm import bpe, quality_model, token_files
from churnhouse.llm.components import connected_components
from churnhouse.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from churnhouse.llm.licenses import ANCHORS, RULES, SENTENCES, find_licenses
from churnhouse.llm.personal_data import Potentials, find_personal_data, redact_personal_data
from churnhouse.llm.quality_rules import apply_quality_rules
from churnhouse.llm.repeated_paragraphs import find_repeated_paragraphs, remove_repeated_paragraphs
from churnhouse.llm.similar_texts import JoinSettings, join_similar_texts, keep_one_of_each_group
from churnhouse.llm.url_filter import Rule, judge_urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# NULL, empty, blank, repeated and very long texts; columns named like inner ones.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (4, "a b"), (5, "word " * 60_000), (None, "x <|endoftext|> é 日本")]


def texts(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    return frame.select("*", F.lit(7).alias("id"), F.lit("r").alias("row"), F.lit(1.5).alias("score"))


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return texts(spark, ODD)


def test_token_ids_and_text_survive_the_round_trip(odd):
    library = Tokenizer.from_file(TOKENIZER)
    rows = bpe.decode_ids(bpe.encode_texts(odd, TOKENIZER), TOKENIZER).collect()
    got = sorted((r.doc_id or 0, r.text, list(r.ids)) for r in rows)
    want = sorted((i or 0, t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t in ODD)
    assert got == want


@pytest.mark.parametrize("letters", ["abcdefghinorst", "ab", "eth"])
def test_long_runs_are_encoded_in_windows_like_whole_ones(letters):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = bpe.transducer(file.read())
    run = "".join(random.Random(1).choices(letters, k=5 * encoder.window))
    want = Tokenizer.from_file(TOKENIZER).encode(run, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(run), "<u4").tolist() == want


def test_token_files_are_read_back_whole_and_in_part(spark, odd):
    folder = "file://" + tempfile.mkdtemp(prefix="tokens-")
    manifest = token_files.write_token_files(odd.repartition(3), folder, TOKENIZER)
    rows = sorted(token_files.read_token_files(spark, folder, manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5]
    at = 0
    for r in rows:
        data = np.array(r.ids, dtype="<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids[-1]) == (at, len(r.ids), zlib.crc32(data), 0)
        at += r.n_tokens
    part = token_files.read_token_files(spark, folder, manifest, [4]).collect()
    assert sorted(part) == sorted(r for r in rows if r.doc_id == 4)


def test_benchmark_passages_match_brute_force(spark, odd):
    rng = random.Random(2)
    items = [(k, prose(rng, rng.choice([1, 4, 9, 10, 30]), 5)) for k in range(8)] + [(8, None), (9, "..")]
    docs = [(k, prose(rng, 60, 6).upper()) for k in range(40)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_words in (200_000, 25):
        found = find_benchmark_passages(texts(spark, docs), benchmark, block_words=block_words).collect()
        for row in found:
            words = docs[row.doc_id][1].lower().split()
            hit, named = set(), set()
            for k, text in items:
                item = re.findall("[a-z0-9]+", text or "")
                size = min(10, len(item))
                for i in range(len(item) - size + 1 if size else 0):
                    for j in range(len(words) - size + 1):
                        if words[j : j + size] == item[i : i + size]:
                            hit |= set(range(j, j + size))
                            named.add(str(k))
            assert {w for a, b in row.spans for w in range(a, b)} == hit and row["items"] == sorted(named)
    assert remove_benchmark_passages(odd, benchmark).count() == len(ODD)
    cut = remove_benchmark_passages(texts(spark, [(1, f"Keep this, {items[7][1]}! " + "and that " * 40)]), benchmark.filter("item_id = 7"))
    assert cut.first().text == "Keep this, ! " + "and that " * 40


def brute_groups(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


@pytest.mark.parametrize("frequent", [50, 5])
def test_similar_texts_match_brute_force(spark, frequent):
    rng = random.Random(frequent)
    bases = [prose(rng, n).split() for n in (3, 8, 30, 60, 60, 150)]
    rows = [(100, None), (101, ""), (102, "\n ")]
    for key in range(90):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
        rows.append((key, " ".join(words)))
    joined = join_similar_texts(texts(spark, rows), JoinSettings(4, 85, frequent, paired_up_to=60)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in joined} == brute_groups(rows, 4, 85)


@pytest.mark.parametrize("frequent", [50, 5])
def test_texts_that_contain_or_extend_others_match_brute_force(spark, frequent):
    rng = random.Random(frequent)
    rows = []
    for key in range(0, 240, 3):
        words = prose(rng, 203, 5_000).split()
        cut = rng.randrange(20, 34)
        first = rng.randrange(cut)
        longer = words + prose(rng, rng.randrange(20, 40), 5_000).split()
        rows += [(key, " ".join(words)), (key + 1, " ".join(words[first : first + 203 - cut])), (key + 2, " ".join(longer))]
    joined = join_similar_texts(texts(spark, rows), JoinSettings(4, 85, frequent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in joined} == brute_groups(rows, 4, 85)


def test_one_text_of_each_group_stays(odd):
    kept = keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5]


def test_components_cross_long_chains(spark):
    links = spark.range(0, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.sql("select 100L, 101L")))
    assert {r.key: r.component for r in found.collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_repeated_paragraphs_are_found_and_cut(spark, odd):
    rng = random.Random(4)
    passage, other = prose(rng, 80), prose(rng, 80)
    near = passage.replace(passage.split()[40], "changed", 1)
    docs = texts(spark, [(1, f"one\n{passage}"), (2, near), (3, f"{other}\ntwo\n{passage}"), (4, other[:100])])
    found = find_repeated_paragraphs(docs)
    assert {(r.doc_id, r.removed) for r in found.collect()} == {(1, False), (2, True), (3, True)}
    cut = {r.doc_id: r.text for r in remove_repeated_paragraphs(docs, found).collect()}
    assert cut == {1: f"one\n{passage}", 2: "", 3: f"{other}\ntwo\n", 4: other[:100]}
    assert find_repeated_paragraphs(odd).count() == 0


def test_paragraphs_of_one_form_find_their_only_copy(spark):
    rng = random.Random(21)
    form, rows = prose(rng, 120).split(), []
    for number in range(80):
        # Much like all others, but only its near copy is similar enough.
        words = [f"own{number}at{at}" if at % 24 == 12 else word for at, word in enumerate(form)]
        near = [f"changed{number}" if at in (40, 80) else word for at, word in enumerate(words)]
        rows += [(number, " ".join(words)), (100 + number, " ".join(near))]
    clusters, lengths = {}, {number: len(text) for number, text in rows}
    for r in find_repeated_paragraphs(texts(spark, rows)).collect():
        if r.end - r.start == lengths[r.doc_id]:
            clusters.setdefault(r.cluster, set()).add((r.doc_id, r.removed))
    assert sorted(map(sorted, clusters.values())) == [[(n, False), (100 + n, True)] for n in range(80)]


def test_passages_are_found_wherever_they_lie(spark):
    rng = random.Random(12)
    passages = [prose(rng, rng.randrange(51, 130)) for _ in range(30)]
    rows, want = [], {}
    for number, passage in enumerate(passages):
        # Once inside a long line, once over several short ones, under the same id.
        words = passage.split()
        lines = "\n".join(" ".join(words[at : at + 17]) for at in range(0, len(words), 17))
        for text in (f"{prose(rng, 90)} {passage} {prose(rng, 90)}", f"{prose(rng, 9)}\n{lines}\n{prose(rng, 200)}"):
            rows.append((number, text))
            want[text] = passage
    clean = [(100 + number, prose(rng, 150)) for number in range(30)] + [(None, prose(rng, 49))] * 2
    docs = texts(spark, rows + clean)
    found = find_repeated_paragraphs(docs)
    by_id = {}
    for r in found.collect():
        by_id.setdefault(r.doc_id, set()).add(r.removed)
    assert by_id == {number: {False, True} for number in range(30)}
    for r in remove_repeated_paragraphs(docs, found).collect():
        if r.doc_id in by_id:
            original = next(text for i, text in rows if i == r.doc_id and text.startswith(r.text[:20]))
            # All of it stays, or the passage goes, but for less than a block at its ends.
            gone = len(original.split()) - len(r.text.split())
            assert gone == 0 or 0 <= len(want[original].split()) - gone <= 40
    kept = [r for r in remove_repeated_paragraphs(docs, found).collect() if (r.doc_id, r.text) in {*rows, *clean}]
    assert len(kept) == 30 + len(clean)


def test_personal_data_and_its_later_mentions(spark, odd):
    text = "Call +1 (555) 123-4567 or mail ann.lee7@example.org. " + "word " * 60 + "Again 555 123 4567, ask ann.lee7; order 99887766."
    potentials = Potentials(np.zeros((12, 5)), 0.0, 4.0)
    row = find_personal_data(texts(spark, [(1, text)]), potentials).first()
    assert [s.kind for s in row.base] == ["phone", "email"]
    assert [text[s.start : s.end] for s in row.spans][2:] == ["555 123 4567", "ann.lee7"]
    assert "99887766" in row.redacted and "4567" not in row.redacted
    redacted = redact_personal_data(odd, potentials)
    assert redacted.columns == odd.columns and redacted.count() == len(ODD)


def test_known_sentences_name_their_licences(spark, odd):
    rows = []
    for number, (name, ids) in enumerate(RULES):
        assert all(any(a in SENTENCES[i].lower() for a in (*ANCHORS, "license")) for i in ids)
        rows.append((number, "Intro\n\n" + ":\n\n".join(SENTENCES[i].replace(" of ", "\n of ", 1) for i in ids) + ". More text."))
    found = {r.doc_id: r.licenses for r in find_licenses(texts(spark, rows)).collect()}
    assert found == {number: [name] for number, (name, _) in enumerate(RULES)}
    assert all(r.licenses == [] for r in find_licenses(odd).collect())


def test_urls_follow_rules_then_learned_templates(spark):
    pages = [(n, f"https://a.example.net/{'spam' if n % 2 else 'news'}/{n}?x") for n in range(200)]
    pages += [(900, None), (901, "no address"), (902, "http://B.Example.ORG/en/7#top"), (903, "http://example.org")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string")
    labelled = frame.filter("page_id < 100").select("url", (F.col("page_id") % 2 == 0).alias("good"))
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/en/", "block")]
    rows = {r.page_id: r for r in judge_urls(frame, labelled, rules).collect()}
    assert len(rows) == len(pages)
    assert all(rows[n].verdict == ("block" if n % 2 else "allow") for n in range(200))
    assert (rows[902].host, rows[902].path, rows[902].rule, rows[902].verdict) == ("b.example.org", "/en/7", "example.org/en/", "block")
    assert (rows[900].host, rows[901].path, rows[903].rule) == ("", "", None)


def labelled_texts(rng, n):
    return [(k, prose(rng, 80) if k % 3 else prose(rng, 80).upper().replace(" ", "!! "), int(k % 3 > 0)) for k in range(n)]


def test_quality_model_ranks_held_out_texts(spark, odd):
    rows = spark.createDataFrame(labelled_texts(random.Random(6), 300), "doc_id bigint, text string, quality int")
    weights = quality_model.fit_quality(rows.filter("doc_id < 200"))
    scored = quality_model.score_quality(rows.filter("doc_id >= 200"), weights).join(rows, "doc_id")
    assert scored.filter((F.col("score") >= 0.5).cast("int") == F.col("quality")).count() >= 95
    assert quality_model.keep_good_texts(odd, weights).columns == odd.columns
    assert quality_model.score_quality(odd, quality_model.fit_quality(rows.limit(0))).filter("score = 0.5").count() == len(ODD)


def test_quality_rules_count_and_reject_outliers(spark, odd):
    rng = random.Random(8)
    plain_or_marked = [prose(rng, 80) if k % 3 else prose(rng, 80).replace(" ", "#$ ") for k in range(600)]
    rows = [(k, text, "en", f"s{k % 2}") for k, text in enumerate(plain_or_marked) if k % 3 or k < 30]
    rows.append((1000, " ".join(["a b c d e f g h i j"] * 3), None, None))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    judged = {r.doc_id: r for r in apply_quality_rules(frame).collect()}
    assert all(judged[k].kept == bool(k % 3) for k, *_ in rows[:-1])
    assert (judged[1000].n_words, judged[1000].n_repeat_words, judged[1000].base_failed) == (30, 30, True)
    plain = odd.select("*", F.lit(None).cast("string").alias("lang"), F.lit("x").alias("source"))
    assert apply_quality_rules(plain).filter("kept").count() == 0


@pytest.mark.parametrize(
    "run",
    [
        lambda d: join_similar_texts(d),
        lambda d: find_repeated_paragraphs(d),
        lambda d: find_licenses(d),
        lambda d: bpe.encode_texts(d, TOKENIZER),
        lambda d: apply_quality_rules(d.select("*", F.lit("a").alias("lang"), F.lit("b").alias("source"))),
    ],
)
def test_empty_tables_give_empty_results(odd, run):
    assert run(odd.limit(0)).count() == 0
