"""Clean a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps with the columns of
``docs``; the last returns token ids. ``folder`` holds ``documents.parquet`` and the
tables that stages learn from: ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from travelpanel.llm import bpe, decontamination, language_id, simhash_dedup, toxicity
from travelpanel.llm.queries import labelled_toxicity, table, tokenizer_file
from travelpanel.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or of which no language has half."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, toxicity.fit(labelled_toxicity(docs, table(spark, folder, "labels"))))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, three bits."""
    return simhash_dedup.drop_near_copies(docs, shingle=3, radius=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left."""
    return bpe.encode(docs, tokenizer_file(), bpe.build_lexicon(docs, tokenizer_file()))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing the result of each in the shared folder."""
    docs, out = table(spark, folder, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
