"""From raw documents to training tokens, in five stages.

Each stage takes what the one before kept. `run` stores every stage's result in the
shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnhouse.llm.bpe import encode_texts
from churnhouse.llm.decontamination import remove_benchmark_passages
from churnhouse.llm.personal_data import fit_potentials, redact_personal_data
from churnhouse.llm.quality_model import keep_good_texts
from churnhouse.llm.queries import quality_weights, table, tokenizer_path
from churnhouse.llm.similar_texts import keep_one_of_each_group
from churnhouse.session import shared_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_texts(docs, quality_weights(docs, table(spark, sf_dir, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _recounted(remove_benchmark_passages(docs, table(spark, sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return _recounted(redact_personal_data(docs, fit_potentials(docs)))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns ``doc_id`` and ``ids``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
