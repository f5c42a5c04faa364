"""Synthetic text and shared helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df
from tidytill.llm.jobs import WORD_VOCABULARY
from tidytill.llm.tokenizing import vocabulary_path
from tidytill.sources.tables import input_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "it",
    "ids",
    "kept",
    "score",
    "count",
    "root",
    "host",
    "size",
    "fold",
    "toxic",
    "load",
    "smallest",
]


def prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words with a very low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(5, 9))) for _ in range(n_words)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two words\x1cor one \u0085 x   y　 \n z",
    "It's 12,345 o'clock!!  We'll  see\n\n  ΟΔΟΣ İstanbul é ́a 漢字 🙂\x00 ",
    "a<|endoftext|>b <|startoftext|>",
    "x" * 20_000,
    "again and " * 3_000,
    " ".join(prose(0, 30_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def reference_token_ids(
    texts: Iterable[str | None], vocabulary: str = WORD_VOCABULARY
) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def query_corpus(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{input_path(data_dir, table_name)}'"
            )
        return connection.sql(query).fetchall()
