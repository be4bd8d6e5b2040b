"""Tests that Arrow batches sent to Python are bounded in size and never split a text."""

import pyarrow as pa
import pyarrow.compute as pc

from wharfline.llm.batches import BATCH_BYTES_SETTING, SLICE_BYTES, map_batches


def collect_batch_sizes(session, num_texts, text_length):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = session.range(num_texts, numPartitions=1).selectExpr(
        f"repeat('x', {text_length}) AS text"
    )
    return [
        row.size
        for row in map_batches(texts_df, measure_batches, "size long").collect()
    ]


def test_batch_exceeds_byte_limit_by_at_most_one_text(spark):
    sizes = collect_batch_sizes(spark.newSession(), 100, 100_000)
    assert sum(sizes) == 100 * 100_000
    assert max(sizes) <= SLICE_BYTES + 100_000


def test_oversized_text_is_not_split(spark):
    assert (
        collect_batch_sizes(spark.newSession(), 2, 2 * SLICE_BYTES)
        == [2 * SLICE_BYTES] * 2
    )


def test_respects_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    assert collect_batch_sizes(session, 100, 100_000) == [100 * 100_000]
