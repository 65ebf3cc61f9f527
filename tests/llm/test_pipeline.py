"""The corpus pipeline from documents to training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_good_documents_whole(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    # A column that a stage might take for its own.
    docs = docs.withColumn("score", F.col("doc_id") * 2)
    columns, left = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        folder = os.path.join(scratch_dir, str(number))
        stage(spark, docs, sf0001).write.parquet(folder)
        before, docs = docs, spark.read.parquet(folder)
        if number == len(corpus_pipeline.STAGES):
            break
        assert docs.columns == columns and 0 < docs.count() <= left
        assert docs.filter("score = doc_id * 2").count() == docs.count()
        left = docs.count()
    # Every document that was left is packed, gapless and within the length of a sequence.
    assert {r.doc_id for r in docs.collect()} == {r.doc_id for r in before.collect()}
    sequences = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert not sequences.filter("n > 2048 or n <> end").count()
    assert sequences.count() <= docs.agg(F.sum("length")).first()[0] / 2048 * 1.05 + 1


def test_no_documents(spark, sf0001):
    nothing = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, sf0001).count() == 0
