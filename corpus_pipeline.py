"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet and read back.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.llm import jobs, language, toxicity
from dealloom.llm.near_duplicates import near_duplicate_groups
from dealloom.llm.packing import packed_pieces
from dealloom.llm.surrogates import with_surrogates
from dealloom.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that do not count as toxic."""
    score = toxicity.toxicity_score(spark, jobs.toxicity_model(spark, sf_dir), F.col("text"))
    return docs.where(score < toxicity.CUT)


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    found = language.language_of(spark, jobs.language_model(spark, sf_dir), F.col("text"))
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, by 5-word shingles overlapping by 80 % or more.

    Of rows with the same id one stays. Documents without an id are in no group and all stay.
    """
    kept = near_duplicate_groups(docs, width=5, percent=80).where("kept and doc_id is not null").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, under the key in SURROGATE_KEY or else one drawn for this run alone."""
    replaced = with_surrogates(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
