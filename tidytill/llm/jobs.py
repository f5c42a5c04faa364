"""Corpus jobs. Each applies one operator to a full table in the data folder and returns one row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.llm import (
    language_id,
    packing,
    repetition,
    toxicity,
    vector_search,
    warc_archive,
)
from tidytill.llm.byte_bpe import BytePairCodec
from tidytill.llm.html_templates import infer_templates, extract_main_text
from tidytill.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tidytill.llm.token_shards import read_token_shards, write_token_shards
from tidytill.llm.tokenizing import vocabulary_path
from tidytill.sources.folders import create_scratch_folder
from tidytill.sources.tables import input_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by 5-word shingle similarity and flag one to keep per group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(similarity)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents, each terminated by token id 0, into sequences of 2,048 tokens."""
    vocab_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), vocab_path, SEQUENCE_LENGTH, end_id=0
    )
    return packing.pack_pieces(chunks, SEQUENCE_LENGTH)


def web_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive pages as WARC records with deduplicated payloads, then read back and list the records."""
    archive_dir = store_dir or create_scratch_folder(spark)
    warc_archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc_archive.restore_records(spark, archive_dir).select(
        warc_archive.page_id(
            warc_archive.header_field("record", "WARC-Record-ID")
        ).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc_archive.header_field("record", "WARC-Type").alias("record_type"),
        warc_archive.page_id(
            warc_archive.header_field("record", "WARC-Refers-To")
        ).alias("refers_to"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the template inferred for its host."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_templates(pages))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    return repetition.measure_quality(read_table(spark, data_dir, "documents")).drop(
        "repeated_spans"
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, terminated by id 1, to seekable shards, then read back and list the entries."""
    shard_dir = store_dir or create_scratch_folder(spark)
    vocab_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    write_token_shards(
        read_table(spark, data_dir, "documents"), shard_dir, vocab_path, end_id=1
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the five nearest neighbors by inner product for each embedding whose id is divisible by 50."""
    quantized = vector_search.quantize("embedding", 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    return vector_search.top_inner_products(queries, vectors, k, skip_own_id=True)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the labeled documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = language_id.train_language_model(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity with a model trained on three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
