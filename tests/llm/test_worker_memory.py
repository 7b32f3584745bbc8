"""Tests for the state that Python workers retain between tasks."""

from fundloom.llm import tokenizing
from fundloom.llm.packing import pack
from fundloom.llm.runtime import map_batches


def test_workers_evict_cached_tokenizer_when_running_another_step(spark):
    def count_cached_encoders(batches):
        for _ in batches:
            yield [[tokenizing._get_encoder.cache_info().currsize]]

    docs = spark.range(40).selectExpr("id AS doc_id", "'some words' AS text")
    assert (
        pack(docs, tokenizing.get_tokenizer_path("byte_bpe_50k.json"), end_id=1).count()
        == 1
    )
    cache_sizes_df = map_batches(
        spark.range(0, 48, numPartitions=48), count_cached_encoders, "encoders int"
    )
    assert {row.encoders for row in cache_sizes_df.collect()} == {0}
