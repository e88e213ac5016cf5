"""The operators applied to the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language
from ledgerline.llm.line_alignment import remove_repeated_blocks
from ledgerline.llm.manifest import leaf_digest, manifest
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.neighbours import nearest_vectors
from ledgerline.llm.ngram_model import score_documents
from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.personal_data import KINDS, find_personal_data, fit_judge, span_list
from ledgerline.llm.pieces import sample_pieces
from ledgerline.llm.resampling import resample
from ledgerline.llm.token_groups import similar_documents


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(_table(spark, root, "documents"), tokenizer, literal=False)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                ["doc_id", "piece"])


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability under a model of four fifths of the documents."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 1")
    return score_documents(_table(spark, root, "documents").withColumn("held_out", held_out))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    found = language.label_languages(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line blocks that an earlier one has."""
    return remove_repeated_blocks(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, root, "embeddings"), "vec_id % 20 = 0")


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One sampled subword segmentation of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(_table(spark, root, "documents"), model)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places and counts of personal data in every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_judge(docs))
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = {i})) as bigint)").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, checked with a seventh of them off by one in ``n_chars``."""
    docs = _table(spark, root, "documents")
    changed = leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaf = leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    return manifest(docs, leaf, F.when(F.expr("crc32(cast(doc_id as string)) % 7 = 0"), changed).otherwise(leaf))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark texts."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return similar_documents(_table(spark, root, "documents"), words=3, percent=90)
