"""The operators applied to the tables of a data folder.

Each function takes ``(spark, folder)``, reads ``<table>.parquet`` from the folder and
judges every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    kneser_ney,
    language_id,
    periodic_runs,
    prefix_trie,
    reply_trees,
    simhash_dedup,
    token_files,
    toxicity,
    url_filter,
)
from travelpanel.llm.tasks import id_fold

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, byte-level BPE unless named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation after formatting it for training and reading it back."""
    return reply_trees.digests(reply_trees.format_branches(reply_trees.linear_trees(conversations)))


def labelled_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their labels; a document's repeated labels count once."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three folds in four."""
    docs, fold = table(spark, folder, "documents"), id_fold("doc_id", 4)
    model = toxicity.fit(labelled_toxicity(docs.where(fold != 2), table(spark, folder, "labels").where(fold != 2)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two folds in three."""
    docs, fold = table(spark, folder, "documents"), id_fold("doc_id", 3)
    found = language_id.identify(docs, language_id.fit(docs.where(fold != 1)))
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score", "spans")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model counted on nine folds in ten."""
    docs, fold = table(spark, folder, "documents"), id_fold("doc_id", 10)
    model = kneser_ney.train(docs.where(fold != 0))
    found = kneser_ney.score(docs, model)
    return found.select(
        "doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    docs = table(spark, folder, "documents")
    return bpe.round_trip(docs, tokenizer_file(), bpe.build_lexicon(docs, tokenizer_file()))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return embedding_dedup.link_embeddings(table(spark, folder, "embeddings"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_dedup.simhash_components(table(spark, folder, "documents"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of all conversations, with a digest of those that end at each node."""
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns, conversations))
    found = nodes.join(prefix_trie.end_digests(ends), ["conv_id", "depth"], "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, its strongest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    best = found.withColumns({"best": F.array_min(ranked), "lines": F.array_join(lines, "")})
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files that hold them."""
    kind = "<u2"  # holds the 49,408 ids of this tokenizer
    tokens = token_files.tokenize(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end=1, kind=kind)
    found = token_files.read_tokens(spark, token_files.write_tokens(tokens, kind))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
