"""Test that each corpus pipeline stage filters out exactly the expected documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import reference_token_ids, prose, with_conflicting_columns
from tests.support import assert_rows, create_df
from tidytill.sources.tables import input_path, stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
TEXTS = {
    1: " ".join(prose(1, 200)),
    2: " ".join(prose(1, 200)),
    3: " ".join(prose(1, 195)),
    4: " ".join(prose(4, 60)),
    5: "too short",
    6: "over and " * 100,
    7: " ".join(map(str, range(100))),
    8: None,
}


@pytest.mark.parametrize("case", ["stage by stage", "whole run", "no documents"])
def test_pipeline(spark, together, tmp_path, case):
    def check(case: str) -> None:
        rows = [
            (doc_id, text, "xx" if doc_id != 4 else None)
            for doc_id, text in [*TEXTS.items(), (4, TEXTS[4])]
        ]
        docs_df = with_conflicting_columns(
            create_df(spark, [] if case == "no documents" else rows, DOCUMENTS_SCHEMA)
        )
        if case == "stage by stage":
            for (_, apply_stage), expected_ids in zip(
                corpus_pipeline.STAGES, [[1, 2, 3, 4, 4, 5, 6], [1, 2, 3, 4, 4], [1, 4]]
            ):
                input_dtypes = docs_df.dtypes
                docs_df = stage(apply_stage(spark, docs_df, str(tmp_path)))
                assert docs_df.dtypes == input_dtypes
                assert_rows(
                    docs_df.select("doc_id", "text"),
                    [(doc_id, TEXTS[doc_id]) for doc_id in expected_ids],
                )
        else:
            docs_df.write.parquet(input_path(tmp_path / case, "documents"))
            expected = [
                (doc_id, len(*reference_token_ids([TEXTS[doc_id]])) + 1)
                for doc_id in (1, 4)
                if case == "whole run"
            ]
            assert_rows(
                corpus_pipeline.run(spark, str(tmp_path / case)).select(
                    "doc_id", "length"
                ),
                expected,
            )

    together(check)
