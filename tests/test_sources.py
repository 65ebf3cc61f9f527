"""File readers, source mappings, versioned tables and text functions."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.functions import text as T
from feedlens.operators import dashboard
from feedlens.schema import REVIEW_SCHEMA
from feedlens.sources import files, ingest


def test_csv_keeps_quoted_newlines_and_doubled_quotes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as fh:
        fh.write("ingest_seq,feedback_id,created_at,text\n")
        fh.write('1,FB1,2025-01-01 10:00:00,"line one\nline two ""quoted"""\n')
        fh.write("2,FB2,2025-01-02,plain\n")
    df = ingest.read_exports(spark, path)
    rows = df.orderBy("ingest_seq").collect()
    assert len(rows) == 2
    assert rows[0].text == 'line one\nline two "quoted"'
    assert rows[1].created_at == dt.datetime(2025, 1, 2)
    assert rows[0].channel == "unknown" and rows[0].rating is None


def test_csv_files_with_different_column_orders(spark, scratch_dir):
    first, second = (os.path.join(scratch_dir, name) for name in ("first.csv", "second.csv"))
    with open(first, "w") as fh:
        fh.write("ingest_seq,feedback_id,created_at,text\n1,FB1,2025-01-01,one\n")
    with open(second, "w") as fh:
        fh.write("text,created_at,region,feedback_id,ingest_seq\ntwo,2025-01-02,north,FB2,2\n")
    rows = ingest.read_exports(spark, [first, second]).orderBy("ingest_seq").collect()
    assert [(r.feedback_id, r.text, r.created_at.day) for r in rows] == [("FB1", "one", 1), ("FB2", "two", 2)]
    assert rows[1].region == "north"
    # Below one folder the headers must agree.
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.read_exports(spark, scratch_dir, fmt="csv").collect()


def test_ids_of_json_lines_do_not_depend_on_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.jsonl")
    with open(path, "w") as fh:
        for n in range(300):
            fh.write(json.dumps({"rating": 5.0, "text": f"text {n % 100}", "timestamp": 1700000000}) + "\n")

    def ids():
        return sorted(r[0] for r in ingest.map_reviews(files.read_landed(spark, path, REVIEW_SCHEMA)).select("feedback_id").collect())

    whole = ids()
    assert len(set(whole)) == 300
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert ids() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_lines_gzip_and_column_map(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.jsonl.gz")
    recs = [
        {"rating": 5.0, "title": "t", "text": "great", "timestamp": 1700000000000},
        {"rating": 1.0, "title": "t", "text": "bad", "timestamp": 1700000100000},
    ]
    with gzip.open(path, "wt") as fh:
        for r in recs:
            fh.write(json.dumps(r) + "\n")
    assert files.is_json_lines(path)
    raw = files.read_landed(spark, path, REVIEW_SCHEMA)
    mapped = ingest.map_reviews(raw.withColumn("_row_key", F.col("text")))
    got = mapped.orderBy("rating").collect()
    assert [r.created_at for r in got] == [
        dt.datetime(2023, 11, 14, 22, 15, 0),
        dt.datetime(2023, 11, 14, 22, 13, 20),
    ]
    assert {r.channel for r in got} == {"unknown"}


def test_missing_required_columns_are_named(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as fh:
        fh.write("review\nnice\n")
    df = files.read_landed(spark, path, "review string")
    with pytest.raises(ValueError) as err:
        files.require_columns(df)
    assert "created_at" in str(err.value) and "review" in str(err.value)
    ok = files.require_columns(files.apply_column_map(
        spark.createDataFrame([("x", "y")], "when string, body string"),
        {"when": "created_at", "body": "text"},
    ))
    assert set(ok.columns) == {"created_at", "text"}


def test_epoch_unit_is_one_decision(spark):
    s = spark.createDataFrame([(1_700_000_000,), (1_700_000_000_000,)], "timestamp long")
    assert ingest.epoch_unit(s) == "ms"
    assert ingest.epoch_unit(spark.createDataFrame([(1_700_000_000,)], "timestamp long")) == "s"


def test_review_ids_unique_and_stable(spark, sf001):
    a = jobs.ingest_product_reviews(spark, sf001).select("feedback_id").collect()
    b = jobs.ingest_product_reviews(spark, sf001).select("feedback_id").collect()
    n = pd.read_parquet(os.path.join(sf001, "product_reviews.parquet")).shape[0]
    assert len(a) == n and len({r[0] for r in a}) == n
    assert sorted(a) == sorted(b)


def test_tweet_filter(spark, sf001):
    tw = pd.read_parquet(os.path.join(sf001, "support_tweets.parquet"))
    pat = re.compile(r"@(?:" + "|".join(ingest.OPERATOR_HANDLES) + r")(?![^\W_]|_)", re.I)
    exp = tw[tw.inbound & tw.text.map(lambda t: bool(pat.search(t)))]
    got = jobs.ingest_support_tweets(spark, sf001).toPandas()
    assert sorted(got.feedback_id) == sorted(exp.tweet_id.astype(str))
    assert got.rating.isna().all() and (got.plan == "unknown").all()
    # Made-up tweets: a longer handle and a second handle after another word.
    df = spark.createDataFrame(
        [("1", True, "@VoltaMobilX hi", "Tue Oct 31 22:10:47 +0000 2017"),
         ("2", True, "hey @voltamobil!", "Tue Oct 31 22:10:47 +0000 2017"),
         ("3", False, "@VoltaMobil reply", "Tue Oct 31 22:10:47 +0000 2017")],
        "tweet_id string, inbound boolean, text string, created_at string",
    )
    kept = ingest.map_tweets(df).collect()
    assert [r.feedback_id for r in kept] == ["2"]
    assert kept[0].created_at == dt.datetime(2017, 10, 31, 22, 10, 47)


def test_unify_counts(spark, sf001):
    out = jobs.unify_feedback_sources(spark, sf001)
    per = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert per["exports"] == pd.read_parquet(os.path.join(sf001, "feedback_raw.parquet")).shape[0]
    assert per["reviews"] == pd.read_parquet(os.path.join(sf001, "product_reviews.parquet")).shape[0]
    assert per["tweets"] == jobs.ingest_support_tweets(spark, sf001).count()


@pytest.mark.parametrize(
    "raw,masked",
    [
        ("mail me at jo.doe+x@example.co.uk now", "mail me at <email> now"),
        ("see https://x.org/a?b=1 or www.foo.de", "see <url> or <url>"),
        ("call +49 170 1234567!", "call <phone> !"),
        ("on 2025-01-01 we", "on <phone> we"),
        ("hi @jürgen_b", "hi <user>"),
        ("https://user@host.tld/x", "https:// <email> /x"),
        (None, ""),
    ],
)
def test_masking_cases(spark, raw, masked):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(T.mask_pii("t")).collect()[0][0] == masked


def test_clean_and_count(spark):
    df = spark.createDataFrame([("  The APP crashes!!! Again...  ",), ("!!!",)], "t string")
    rows = df.select(T.clean_text("t").alias("c")).select("c", T.word_count("c")).collect()
    assert rows[0][0] == "the app crashes again" and rows[0][1] == 4
    assert rows[1][0] == "" and rows[1][1] == 0


def test_search_is_literal_and_unicode_case_insensitive(spark):
    # Made-up rows for the explorer search.
    df = spark.createDataFrame(
        [("1", dt.datetime(2025, 1, 1), "Die Straße ist laut", "negative"),
         ("2", dt.datetime(2025, 1, 2), "a.b literal", "positive"),
         ("3", dt.datetime(2025, 1, 3), None, "neutral")],
        "feedback_id string, created_at timestamp, text string, sentiment_label string",
    )
    for c in ["channel", "plan", "customer_segment", "complaint_category", "topic_label"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("rating", F.lit(None).cast("int")).withColumn("sentiment_score", F.lit(0.0))
    def ids(query):
        return [r.feedback_id for r in dashboard.search_feedback_text(df, query).collect()]

    assert ids("STRASSE") == ["1"]
    assert ids("a.b") == ["2"] and ids("a?b") == []
    assert len(ids(None)) == 3


def test_load_source_canonical_mapping(spark, scratch_dir):
    # Made-up tweet export: ids with leading zeros, tweet-style dates, no rating.
    path = os.path.join(scratch_dir, "tweets.csv")
    with open(path, "w") as fh:
        fh.write("tweet_id,created_at,body\n")
        fh.write("0012,Tue Oct 31 22:10:47 +0000 2017,first\n")
        fh.write("0013,Tue Oct 31 23:10:47 +0000 2017,second\n")
        fh.write("0014,not a date,third\n")
    df = ingest.load_source(
        spark, "file", path, "tweet_id string, created_at string, body string",
        column_map={"tweet_id": "feedback_id", "body": "text"}, limit=2,
    )
    rows = df.orderBy("feedback_id").collect()
    assert [r.feedback_id for r in rows] == ["0012", "0013"]
    assert rows[0].created_at == dt.datetime(2017, 10, 31, 22, 10, 47)
    assert rows[0].rating is None and rows[0].region == "unknown"
    with pytest.raises(ValueError):
        ingest.load_source(spark, "sample", path)


def test_to_canonical_epochs_and_missing_ids(spark):
    df = spark.createDataFrame(
        [(1_700_000_000_000, "a", 4.0), (1_700_000_100_000, "b", None)],
        "created_at long, text string, rating double",
    )
    rows = ingest.to_canonical(df).orderBy("created_at").collect()
    assert rows[0].created_at == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert len({r.feedback_id for r in rows}) == 2
