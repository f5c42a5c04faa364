"""Convert raw documents into packed training sequences using four stages of `tidytill.llm` operators.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is written
to shared storage and read back, so losing an executor never recomputes an earlier stage. See each operator
for how it handles edge cases. The filter stages preserve their input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tidytill.llm.jobs import SEQUENCE_LENGTH, WORD_VOCABULARY, read_table
from tidytill.llm.language_id import filter_by_language, train_language_model
from tidytill.llm.near_duplicates import drop_near_duplicates
from tidytill.llm.packing import chunk_documents, pack_pieces
from tidytill.llm.repetition import filter_by_quality
from tidytill.llm.tokenizing import vocabulary_path
from tidytill.sources.tables import stage


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` labels and keep the documents it identifies with high confidence.

    Texts that are null or contain no letters are dropped. If no document has a `lang` label, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have at least 50 words and stay within the repetition thresholds."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, append end token 0, and pack its chunks into sequences of at most 2,048 tokens."""
    chunks_df = chunk_documents(
        docs, vocabulary_path(WORD_VOCABULARY), SEQUENCE_LENGTH, end_id=0
    )
    return pack_pieces(chunks_df, SEQUENCE_LENGTH)


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
