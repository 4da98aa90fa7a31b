"""Jobs over the landed document, page and embedding tables.

Each takes ``(spark, root)``, where ``root`` holds one Parquet data set per
table, and applies one operator with its production settings to a whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealloom.llm import language, quality, toxicity
from dealloom.llm.embedding_links import linked_embeddings
from dealloom.llm.near_duplicates import near_duplicate_groups
from dealloom.llm.packing import packed_pieces
from dealloom.llm.segmentation import segmented_documents
from dealloom.llm.shared import fold, stored_table
from dealloom.llm.surrogates import with_surrogates
from dealloom.llm.training import labelled_sample
from dealloom.llm.vector_search import nearest_vectors
from dealloom.llm.web_archive import archived_pages


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all documents: 3-word shingles overlapping by 85 % or more."""
    return near_duplicate_groups(_table(spark, root, "documents"), width=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with cosine 0.93 or more, and the groups they form."""
    return linked_embeddings(_table(spark, root, "embeddings"), cosine=0.93)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces, placed in sequences of 4096 tokens."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    return packed_pieces(_table(spark, root, "documents"), path).drop("ids")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to compressed web archives and read back, one row per record."""
    return archived_pages(_table(spark, root, "pages")).drop("payload", "url")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Fitted on a bounded sample of the documents labelled toxic or not, outside the held-out fold."""
    labels = _table(spark, root, "labels").where(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_sample(_table(spark, root, "documents"), labels, texts=1_500)
    return toxicity.train(sample["text"].tolist(), sample["label"].to_numpy())


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; the third of the labels that is held out takes no part in training."""
    score = toxicity.toxicity_score(spark, toxicity_model(spark, root), F.col("text"))
    return _table(spark, root, "documents").select("doc_id", score.alias("score")).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; learnt from all labels but the fifth that is held out."""
    labels = _table(spark, root, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    documents = stored_table(quality.measured_documents(_table(spark, root, "documents")), "quality")
    model = quality.train_on_documents(documents, labels)
    return quality.score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_model(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> language.LanguageModel:
    """Fitted on a bounded sample of the documents with a known language, outside the held-out fold."""
    documents = _table(spark, root, "documents").where(fold("doc_id", 4) != 2)
    sample = labelled_sample(documents, documents.select("doc_id", F.col("lang").alias("label")), texts=1_000,
                             characters=2_000_000)
    return language.train(sample["text"].tolist(), sample["label"].tolist(), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    found = language.language_of(spark, language_model(spark, root), F.col("text"))
    return _table(spark, root, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "found.*")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def sampled_segmentations(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document into pieces of a public vocabulary."""
    return segmented_documents(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def documents_with_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates under ``key``, or else a key drawn for this run alone."""
    return with_surrogates(_table(spark, root, "documents"), key or secrets.token_hex(32)).select("doc_id", "text", "n_replaced")
