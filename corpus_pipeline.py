"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language
from ledgerline.llm.line_alignment import remove_repeated_blocks
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.personal_data import find_personal_data, fit_judge, redact
from ledgerline.llm.scratch import Scratch


def _held(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns in one, so that an operator's own columns can't clash with them."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed`` rows, with their new text and its length."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are in no language of the corpus, or in none for the most part."""
    return language.keep_known_languages(docs, language.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out line blocks that an earlier document has, and documents with nothing else."""
    changed = remove_repeated_blocks(_held(docs))
    return _with_text(docs, changed.where("n_removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    # A document that is stored twice is its own near-duplicate.
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of each address and number."""
    found = find_personal_data(_held(docs), fit_judge(docs))
    return _with_text(docs, found.withColumn("text", redact()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, with their places in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer), ["doc_id", "piece"])


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents below ``sf_dir``; each one reads what the last one wrote."""
    docs, scratch = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "pipeline")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
