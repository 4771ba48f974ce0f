import pytest
from pyspark.sql import functions as F

from tapeloom.llm.shards import SHARD, Shards


@pytest.mark.parametrize("text", ["the same words again", "", None])
@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, 7, id)", "bigint(null)"])
def test_duplicate_rows_do_not_skew_shards(spark, doc_id, text):
    docs = spark.range(6000).select(
        F.expr(doc_id).alias("doc_id"), F.lit(text).cast("string").alias("text")
    )
    shards = Shards.deal(docs, shard_bytes=4000)
    row_counts = dict(shards.rows.groupBy(SHARD).count().collect())
    assert sum(row_counts.values()) == 6000 and max(row_counts.values()) < 250
    assert set(row_counts) <= set(range(shards.count))
