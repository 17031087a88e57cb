"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    byte_pairs,
    chat,
    exact_duplicates,
    fill_in_middle,
    line_quality,
    near_duplicates,
    packing,
    repeated_passages,
    secrets,
    sentence_pieces,
    token_counts,
    url_rules,
    whitening,
)

# Hosts and paths that may or may not be crawled; the longest fitting rule decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, whether it is kept, and its text without boilerplate lines."""
    return line_quality.judge_documents(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer or _vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    rules = spark.createDataFrame([*URL_RULES.items()], "rule string, action string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary or _vocabulary("byte_bpe_50k.tiktoken"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations that no longer one continues, as text."""
    return chat.render_conversations(_table(spark, data_dir, "conversations"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secrets.secret_digest(secrets.find_secrets(_table(spark, data_dir, "documents")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages that stand earlier, and a digest of the rest."""
    cleaned = repeated_passages.drop_repeated_passages(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives the text back."""
    model = model or _vocabulary("piece_bpe_32k.model")
    decoded = sentence_pieces.encode_texts(_table(spark, data_dir, "documents"), model, decoded=True)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for infilling, and of the text restored from that."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def byte_pair_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    tokenizer = tokenizer or _vocabulary("byte_bpe_50k.json")
    decoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), tokenizer, decoded=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components, whitened."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
