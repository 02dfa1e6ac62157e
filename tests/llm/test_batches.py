"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow.compute as pc
import pytest

from pantrylens.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF, map_batches

TEXT_BYTES = 100_000


def text_bytes_per_batch(session, n_docs, text_bytes):
    """Return the total text size in bytes of each batch in a single partition."""

    def sum_text_bytes(batches):
        return (
            [[pc.sum(pc.binary_length(batch["text"])).as_py()]] for batch in batches
        )

    docs = session.range(n_docs, numPartitions=1).selectExpr(
        f"rpad(id, {text_bytes}) AS text"
    )
    return [
        row.bytes for row in map_batches(docs, sum_text_bytes, "bytes bigint").collect()
    ]


@pytest.mark.parametrize("own_limit", [None, 2 * BATCH_BYTES])
def test_batch_size_uses_default_limit_unless_session_overrides_it(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_CONF, own_limit)
    batch_sizes = text_bytes_per_batch(session, 200, TEXT_BYTES)
    assert sum(batch_sizes) == 200 * TEXT_BYTES
    assert max(batch_sizes) == pytest.approx(own_limit or BATCH_BYTES, abs=TEXT_BYTES)


def test_text_larger_than_batch_limit_is_not_split(spark):
    assert (
        text_bytes_per_batch(spark.newSession(), 2, 2 * BATCH_BYTES)
        == [2 * BATCH_BYTES] * 2
    )
