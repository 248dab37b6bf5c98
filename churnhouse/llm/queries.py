"""The text operators with their production settings, over stored tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.llm.bpe import decode_ids, encode_texts
from churnhouse.llm.decontamination import find_benchmark_passages
from churnhouse.llm.fill_in_middle import fill_in_middle, original_text
from churnhouse.llm.licenses import find_licenses
from churnhouse.llm.packing import pack_documents
from churnhouse.llm.personal_data import KINDS, find_personal_data, fit_potentials
from churnhouse.llm.quality_model import fit_quality, score_quality
from churnhouse.llm.quality_rules import apply_quality_rules
from churnhouse.llm.repeated_paragraphs import find_repeated_paragraphs
from churnhouse.llm.similar_texts import JoinSettings, join_similar_texts
from churnhouse.llm.token_files import read_token_files, write_token_files
from churnhouse.llm.url_filter import Rule, judge_urls
from churnhouse.session import shared_dir

URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    docs = table(spark, source, "documents")
    found = find_personal_data(docs, fit_potentials(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    found = find_benchmark_passages(table(spark, source, "documents"), table(spark, source, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return find_licenses(table(spark, source, "documents"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose four-word runs agree to at least 85 percent."""
    return join_similar_texts(table(spark, source, "documents"), JoinSettings(words=4, percent=85))


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token files, then read every one of them back."""
    folder = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    manifest = write_token_files(table(spark, source, "documents"), folder, tokenizer_path())
    return read_token_files(spark, folder, manifest).drop("ids")


def repeated_paragraphs(spark: SparkSession, source: str) -> DataFrame:
    """Paragraphs of 50 words or more that repeat across documents."""
    return find_repeated_paragraphs(table(spark, source, "documents"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page by its address.

    An address ends in the number of the document that the page was made into,
    whose labels say whether the page is good.
    """
    pages, labels = table(spark, source, "pages"), table(spark, source, "labels")
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]{1,18})[^/0-9]?[^/]*/?$', 1) as bigint)")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", good.alias("good"))
    return judge_urls(pages, labelled, URL_RULES)


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's token ids, and of the text they decode to."""
    encoded = encode_texts(table(spark, source, "documents"), tokenizer_path())
    return decode_ids(encoded, tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the classifier, to judge it by."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = table(spark, source, "documents")
    scores = score_quality(docs, quality_weights(docs, table(spark, source, "labels")))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_weights(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000):
    """The classifier's weights, from at most ``max_rows`` labels that are not held out. They are
    chosen before any text is read, so only their texts move."""
    labelled = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = labelled.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), max_rows=max_rows)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Documents that pass fixed limits and lie in the bulk of their source."""
    return apply_quality_rules(table(spark, source, "documents"))


def rearranged_texts(spark: SparkSession, source: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle: digests of the result and of
    the text restored from it."""
    done = fill_in_middle(table(spark, source, "documents"))
    return done.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, source, "documents"), tokenizer_path()).drop("ids")
