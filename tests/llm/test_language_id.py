"""Tests for language identification using synthetic languages."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from tidytill.llm.language_id import (
    count_ngrams,
    identify_languages,
    filter_by_language,
    train_language_model,
)

LABELLED_SCHEMA = "lang string, text string"


def test_ngrams_do_not_cross_word_or_text_boundaries():
    row_indices, buckets, counts = count_ngrams(["Abab, ÉB9ab", "", "ab"])
    words = [" abab ", " éb ", " ab "]
    ngrams = [
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    ]
    assert sorted(counts[row_indices == 0]) == sorted(
        Counter(ngram for ngram in ngrams if ngram != " ").values()
    )
    assert 1 not in row_indices
    assert buckets[row_indices == 2].tolist() == count_ngrams(["ab"])[1].tolist()


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(spark):
    alphabets = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}
    examples = [
        (lang, " ".join(prose(n, 40, alphabet)))
        for lang, alphabet in alphabets.items()
        for n in range(5)
    ]
    model = train_language_model(
        with_conflicting_columns(
            create_df(
                spark, examples + [(None, "zzz"), ("lost", None)], LABELLED_SCHEMA
            )
        )
    )
    assert model.languages == ["greek", "latin"]

    mostly_greek = " ".join(prose(7, 2_000, "abcdefgh") + prose(8, 30_000, "αβγδεζηθ"))
    rows = [
        (1, mostly_greek),
        (2, "ΑΒΓΔ ΕΖΗ"),
        (3, "bad cafe"),
        (3, "bad cafe"),
        (None, "face"),
    ]
    docs_df = create_documents_df(spark, rows + [(4, None), (5, ""), (6, "12 ² ́ ?!")])
    expected = [(1, "greek"), (2, "greek"), (3, "latin"), (3, "latin"), (None, "latin")]
    expected += [(4, "und"), (5, "und"), (6, "und")]
    assert_rows(identify_languages(docs_df, model).drop("score"), expected)
    assert_rows(filter_by_language(docs_df, model), create_documents_df(spark, rows))
    assert_rows(
        filter_by_language(docs_df, model, languages=["greek"]).select("doc_id"),
        [(1,), (2,)],
    )
    edge_case_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert all(
        0 <= row.score <= 1 for row in identify_languages(edge_case_df, model).collect()
    )


def test_unseen_script_is_filtered_out_as_low_confidence(spark):
    model = train_language_model(
        create_df(
            spark, [("latin", " ".join(prose(0, 2_000, "abcdefgh")))], LABELLED_SCHEMA
        )
    )
    latin = prose(1, 60, "abcdefgh")
    cyrillic = prose(2, 60, "абвгдежз")
    docs_df = create_documents_df(
        spark,
        [
            (1, " ".join(latin)),
            (2, " ".join(latin + cyrillic[:5])),
            (3, " ".join(cyrillic)),
        ],
    )
    expected = [(1, "latin", 1.0), (2, "latin", 1.0), (3, "latin", 0.0)]
    assert_rows(
        identify_languages(docs_df, model).selectExpr(
            "doc_id", "lang_pred", "round(score, 3)"
        ),
        expected,
    )
    assert_rows(filter_by_language(docs_df, model).select("doc_id"), [(1,), (2,)])


def test_tie_resolves_to_first_language_and_is_filtered_out_as_low_confidence(spark):
    model = train_language_model(
        create_df(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    docs_df = create_documents_df(spark, [(1, "same")])
    assert identify_languages(docs_df, model).collect() == [
        (1, "a", pytest.approx(0.5))
    ]
    assert filter_by_language(docs_df, model).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        create_documents_df(spark, [(1, "text")]), model
    ).collect() == [(1, "und", 0.0)]
    assert filter_by_language(create_documents_df(spark, []), model).collect() == []
