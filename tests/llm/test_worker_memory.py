"""Tests that a reused Python worker does not retain a stage's tokenizer in later stages."""

import gc

import pyarrow as pa

from formloom.llm.batches import apply_text_udf
from formloom.llm.token_ids import encode_packed_ids
from formloom.llm.vocabulary import broadcast_tokenizer


def test_worker_releases_tokenizer_in_stage_without_tokenization(spark):
    tokenizer_broadcast = broadcast_tokenizer(spark)
    num_workers = spark.sparkContext.defaultParallelism
    docs_df = spark.range(num_workers, numPartitions=num_workers).selectExpr(
        "'some words' AS text"
    )

    def count_live_tokenizers(tokenize):
        def count(texts):
            if tokenize:
                encode_packed_ids(texts, tokenizer_broadcast.value)
            return pa.repeat(
                sum(type(obj).__name__ == "_WordTokenizer" for obj in gc.get_objects()),
                len(texts),
            )

        return apply_text_udf(spark, count, "BIGINT")

    def apply_identity_udf():
        return apply_text_udf(spark, lambda texts: texts, "STRING")

    tokenized_df = docs_df.select(
        count_live_tokenizers(True), apply_identity_udf(), count_live_tokenizers(False)
    )
    assert {(before, after) for before, _, after in tokenized_df.collect()} == {(1, 1)}
    assert {
        num_live
        for _, num_live in docs_df.select(
            apply_identity_udf(), count_live_tokenizers(False)
        ).collect()
    } == {0}
