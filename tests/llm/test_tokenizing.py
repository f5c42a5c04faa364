"""Tests that word-level encoding matches the tokenizers library and byte-level BPE matches tiktoken."""

import random
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, reference_token_ids
from tests.support import evaluate
from tidytill.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary, read_ranks
from tidytill.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from tidytill.llm.perfect_hash import PerfectHash
from tidytill.llm.piece_cache import PieceCache
from tidytill.llm.tokenizing import pack_ids, text_encoder, vocabulary_path
from tidytill.llm.words import split_words


def _make_random_texts() -> list[str]:
    rng = random.Random(3)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *"     \n\n'''stmdaZ19².,!é́Σß漢🙂​᠎﻿",
        "ll",
        "re",
        " the",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3_000)
    ] + EDGE_CASE_TEXTS[1:]


def _make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(vocabulary):
    texts = _make_random_texts()
    encode = text_encoder(Path(vocabulary_path(vocabulary)).read_text(encoding="utf-8"))
    for batch in ([""], texts[:100], texts):
        assert encode([text.encode() for text in batch]) == list(
            map(pack_ids, reference_token_ids(batch, vocabulary))
        )


@pytest.mark.parametrize(
    "max_bytes, expected", [(2**20, [b"a", b"b", b"c"]), (0, [b"a", b"b", b"c", b"a"])]
)
def test_piece_cache_reencodes_only_after_eviction(max_bytes, expected):
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces)
        or [piece.upper() for piece in pieces],
        max_bytes,
    )
    assert cache.encode(*split_words([b"a b a", b""])[:3]).to_pylist() == [b"ABA", b""]
    assert cache.encode(*split_words([b"c a"])[:3]).to_pylist() == [b"CA"]
    assert cache_misses == expected


@pytest.mark.parametrize("size", [1, 2, 3, 5_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = [str(i).encode() for i in range(size)]
    assert sorted(map(PerfectHash(keys).slot, keys)) == list(range(size))


@pytest.mark.parametrize(
    "name, pattern",
    [(BYTE_VOCABULARY, SPLIT_PATTERN), ("byte_bpe_multi_50k.tiktoken", r"\w+ ?|\W")],
)
def test_byte_level_bpe_matches_tiktoken(name, pattern):
    ranks = read_ranks(vocabulary_path(name))
    texts = _make_random_texts()
    vocabulary = Vocabulary(ranks, pattern)
    utf8_texts = [text.encode() for text in texts]
    token_ids = vocabulary.encode(utf8_texts)
    assert token_ids.to_pylist() == list(
        map(_make_tiktoken_encoder(ranks, pattern), texts)
    )
    assert vocabulary.decode(token_ids).to_pylist() == utf8_texts
    assert vocabulary.encode([b""]).to_pylist() == [[]]


def test_codec_encodes_and_decodes_columns(spark):
    path = vocabulary_path(BYTE_VOCABULARY)
    codec = BytePairCodec(spark, path)
    reference_encode = _make_tiktoken_encoder(read_ranks(path))
    token_ids = evaluate(spark, codec.encode, EDGE_CASE_TEXTS)
    assert token_ids == [reference_encode(text or "") for text in EDGE_CASE_TEXTS]
    decoded = evaluate(
        spark, codec.decode, [*token_ids, None, [None], [-1], [5, 10**6]], "array<int>"
    )
    assert decoded == [(text or "").encode() for text in EDGE_CASE_TEXTS] + [None] * 4
    assert (
        create_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )
