"""The operations applied to the tables of a data folder.

Each function takes a session and the folder that holds ``<name>.parquet``.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.license_rules import with_licenses
from freightlens.llm.near_duplicates import near_duplicates
from freightlens.llm.packing import pack_documents
from freightlens.llm.personal_data import KINDS, candidate_spans, span_list, with_personal_data
from freightlens.llm.pieces import encode_and_decode
from freightlens.llm.quality import text_statistics, with_verdicts
from freightlens.llm.repeated_passages import without_repeated_passages
from freightlens.llm.token_counts import with_token_counts
from freightlens.llm.top_k import to_integers, top_k
from freightlens.llm.url_filter import classify_urls, parse_rules

#: Tokens that fit into one training example.
TOKEN_LIMIT = 2048

URL_RULES = """
allow org/
block example.org/es/
block example.org/en/1
allow com/fr/
block com/de/
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors, by inner product, of every 50th vector."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", to_integers("embedding").alias("vector"))
    return (top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
            .withColumn("rank", F.col("rank").cast("int")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, parse_rules(URL_RULES)).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for one example."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (with_token_counts(docs, _tokenizer("word_bpe_49k.json"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                    (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    pieces = _table(spark, data_dir, "documents").select(
        "doc_id", encode_and_decode("text", model).alias("pieces")).select("doc_id", "pieces.*")
    return pieces.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind and the places of all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", candidate_spans(F.col("text")).alias("candidates"))
    found = with_personal_data(docs)
    strict = F.filter("spans", lambda s: s["strict"])

    def number(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(i).alias(f"n_{KINDS[i].name}") for i in range(4)],
        F.sha2(span_list(strict).cast("binary"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", text_statistics(F.col("text")).alias("statistics"))
    return with_verdicts(counted).select(
        "doc_id", *[f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "statistics.n_lines")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return with_licenses(docs).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document and the number of its links."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a checksum of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).drop("text")
