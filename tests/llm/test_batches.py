"""Tests that Arrow batch size is limited without changing the session config."""

import pyarrow as pa

from lexibind.llm.batches import BATCH_BYTES, apply_arrow_batches
from tests.support import settings


def test_splits_large_batch_without_changing_session_config(spark):
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(0, 100, numPartitions=1).selectExpr(
        "repeat('x', 100000) as text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        original_conf = spark.conf.getAll
        sizes = [
            size
            for (size,) in texts_df.select(
                apply_arrow_batches(get_batch_size, "bigint", "text")
            ).collect()
        ]
        assert (
            len(sizes) == 100
            and max(sizes) <= BATCH_BYTES
            and spark.conf.getAll == original_conf
        )
