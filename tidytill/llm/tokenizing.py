"""Encode text as token ids using a `tokenizers` vocabulary file.

Ids are packed into a binary column of little-endian unsigned 32-bit integers, so Spark can compute lengths,
slices and checksums without unpacking them.
"""

import json
import os
import struct
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidytill.llm.piece_cache import LOOKUP_BYTES, PieceCache
from tidytill.llm.tasks import apply_text_udf
from tidytill.llm.words import split_words

ID_BYTES = 4

_WORDS_PER_CALL = 500

# Tokenizer steps that process each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a fixed-size vocabulary file so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the full text."""
    first, *rest = _component_steps(definition["pre_tokenizer"], "pretokenizers") or [
        None
    ]
    return (
        first in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _component_steps(definition["normalizer"], "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    packed = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids, offsets = (
            pack_ids(encoding.ids),
            np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1)) * ID_BYTES,
        )
        packed += [
            ids[word_start:word_end]
            for word_start, word_end in pairwise(offsets.tolist())
        ]
    return packed


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    """Return a function that encodes UTF-8 texts as packed ids without truncating or adding special tokens.

    If the tokenizer processes words independently, each worker caches word encodings to avoid recomputing them.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = PieceCache(partial(_encode_words, tokenizer))

    def encode_by_word(texts: list[bytes]) -> list[bytes]:
        words = split_words(texts)
        return cache.encode(words.vocabulary, words.codes, words.bounds).to_pylist()

    def encode_by_text(texts: list[bytes]) -> list[bytes]:
        return [
            pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)
            for text in texts
        ]

    return encode_by_word if _is_wordwise(json.loads(definition)) else encode_by_text


def encode_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append `end_id` and return (doc_id, ids). Null text is treated as empty."""
    definition = broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    packed_end_id = pack_ids([end_id])

    def encode(texts: list[bytes]) -> list[bytes]:
        return [ids + packed_end_id for ids in text_encoder(definition.value)(texts)]

    ids = apply_text_udf(
        documents.sparkSession, encode, "binary", "text", size=LOOKUP_BYTES
    )
    return documents.select("doc_id", ids.alias("ids"))
