"""Corpus jobs over the tables ``documents``, ``labels`` and ``benchmark``, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.llm.collocations import collocations
from incidentlake.llm.decontamination import contamination, covered_words
from incidentlake.llm.language_id import identify_languages, learn_languages
from incidentlake.llm.language_model import score_texts
from incidentlake.llm.near_copies import near_copies
from incidentlake.llm.packing import pack
from incidentlake.llm.personal_data import KINDS, find_personal_data
from incidentlake.llm.quality import fit_quality, score_quality
from incidentlake.llm.samples import fold
from incidentlake.llm.token_counts import count_tokens
from incidentlake.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three id folds; ``predicted`` marks scores from 0.7."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = fit_toxicity(documents, labels.where(fold(F.col("doc_id"), 3) != 1))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four of five id folds; ``predicted`` marks scores from 0.3."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = fit_quality(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three of four id folds."""
    documents = _table(spark, root, "documents")
    profiles = learn_languages(documents.where(fold(F.col("doc_id"), 4) != 2))
    return identify_languages(documents, profiles).select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def vocabulary() -> str:
    """The vocabulary that corpus jobs count tokens with, in the folder that ``$TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document; ``over_limit`` marks more than 2,048."""
    return count_tokens(_table(spark, root, "documents"), vocabulary()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document (16 hex digits) and the smallest id among its near copies (three words, two bits)."""
    return near_copies(_table(spark, root, "documents"), shingle_words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and which items those are."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    hits = covered_words(F.col("ranges"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 512 to 4,096 tokens packed from all documents: a row for each piece of a document."""
    return pack(count_tokens(_table(spark, root, "documents"), vocabulary()))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of nine of ten id folds."""
    documents = _table(spark, root, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 10) != 0).alias("training"))
    return score_texts(documents).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: numbers of plain spans by kind, their digest, and all spans as ``kind:start:end``."""
    found = find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    listed = "array_join(transform({0}, m -> concat_ws(':', m.kind, m.start, m.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(plain, m -> m.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(listed.format("plain")).cast("binary"), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of two to five words of every language, from all documents."""
    return collocations(_table(spark, root, "documents"), longest=5, least=100, top=2_000)
