"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept.  Every result
but the last is written as Parquet to the shared checkpoint folder and read
again, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.llm.decontamination import contamination
from incidentlake.llm.near_copies import keep_one_copy
from incidentlake.llm.packing import pack
from incidentlake.llm.personal_data import find_personal_data, redact
from incidentlake.llm.quality import fit_quality, keep_good
from incidentlake.llm.queries import vocabulary
from incidentlake.llm.token_counts import count_tokens
from incidentlake.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects (score under 0.3)."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (three-word shingles, two bits)."""
    return keep_one_copy(docs, shingle_words=3, max_bits=2)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)
    return found.where(F.size("ranges") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of personal data; ``n_chars`` follows the text."""
    return redact(find_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack(count_tokens(docs, vocabulary()))


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, f"corpus-{uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
