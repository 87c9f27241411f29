"""Tests that Arrow batches sent to Python are limited to a few megabytes and never split or truncate a text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lpad

from stowline.llm.corpus import SMALL_BATCH_CONF, use_small_batches


def test_batches_respect_byte_limit_without_data_loss(spark):
    def iter_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(pc.sum(pc.binary_length(texts)), len(texts))

    session = spark.newSession()
    use_small_batches(session)
    docs = session.range(2000, numPartitions=1).select(
        lpad("id", 10_000, "x").alias("text")
    )
    batch_sizes = [
        size for (size,) in docs.mapInArrow(iter_batch_sizes, "bytes long").collect()
    ]
    assert sum(batch_sizes) == 20_000_000 and max(batch_sizes) < 3 * 2**20
    assert (
        docs.select(F.max(arrow_udf(get_batch_size, "long")("text"))).first()[0]
        < 3 * 2**20
    )

    oversized_doc = session.range(1).select(lpad("id", 5_000_000, "x").alias("text"))
    assert oversized_doc.mapInArrow(iter_batch_sizes, "bytes long").collect() == [
        (5_000_000,)
    ]


def test_preserves_user_configured_batch_sizes(spark):
    session = spark.newSession()
    for key in SMALL_BATCH_CONF:
        session.conf.set(key, "77")
    use_small_batches(session)
    assert {session.conf.get(key) for key in SMALL_BATCH_CONF} == {"77"}
