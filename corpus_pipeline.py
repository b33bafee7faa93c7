"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that its predecessor kept, and the folder of
the tables. All but the last return documents with the same columns. :func:`run` writes what a stage
returns as Parquet in the shared folder and reads it again for the next, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.near_duplicates import near_duplicates
from freightlens.llm.packing import pack_documents
from freightlens.llm.personal_data import candidate_spans, masked, with_personal_data
from freightlens.llm.quality import text_statistics, with_verdicts
from freightlens.llm.repeated_passages import without_repeated_passages
from freightlens.session import new_work_dir


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and the others in a struct ``rest``, where no added column can replace them."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("rest"))


def _with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from a changed ``text`` and ``rest``; ``n_chars`` follows the text."""
    n_chars = F.length("text").cast(like.schema["n_chars"].dataType)
    return docs.select(*[n_chars.alias(c) if c == "n_chars" else F.col(c) if c in ("doc_id", "text")
                         else F.col("rest")[c].alias(c) for c in like.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts fail them; equal rows share their lot."""
    counted = docs.select("lang", "source", text_statistics(F.col("text")).alias("statistics"),
                          F.struct(*docs.columns).alias("doc"))
    return with_verdicts(counted).where("kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Texts without words, null ones among them, are like no other and stay. So do rows without an id, and rows that
    share the smallest id.
    """
    others = near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that ones of smaller id have. Null texts stay null."""
    return _with_text(without_repeated_passages(_set_apart(docs, "doc_id", "text")), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a placeholder for each piece of personal data. Null texts stay null."""
    found = with_personal_data(_set_apart(docs, "doc_id", "text")
                               .withColumn("candidates", candidate_spans(F.col("text"))))
    return _with_text(found.withColumn("text", masked("text", "spans")), docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
