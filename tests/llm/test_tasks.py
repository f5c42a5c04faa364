"""Test that texts are passed to Python workers untruncated, in size-limited Arrow batches."""

import pyarrow as pa
import pytest

from tidytill.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_texts

TEXT_BYTES = 10_000


@pytest.mark.parametrize("chosen", [None, 100_000])
def test_batches_respect_configured_size_limit(spark, configure, chosen):
    if chosen:
        configure({BATCH_BYTES_CONFIG_KEY: str(chosen)})

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = spark.range(0, 1_000, 1, 1).selectExpr(
        f"rpad(id, {TEXT_BYTES}, 'x') AS text"
    )
    max_size, total_size = (
        map_texts(texts_df, measure_batches, "size long")
        .selectExpr("max(size)", "sum(size)")
        .first()
    )
    assert max_size <= (chosen or BATCH_BYTES) + TEXT_BYTES
    assert total_size == 1_000 * TEXT_BYTES
