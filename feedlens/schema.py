"""Fixed schemas of the canonical and stored feedback tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight canonical columns every source is mapped onto, in this order.
CANONICAL_COLUMNS = [
    "feedback_id",
    "created_at",
    "channel",
    "plan",
    "region",
    "customer_segment",
    "rating",
    "text",
]

DIMENSIONS = ["channel", "plan", "region", "customer_segment"]

SENTIMENT_LABELS = ["negative", "neutral", "positive"]

CANONICAL_SCHEMA = StructType(
    [
        StructField("feedback_id", StringType()),
        StructField("created_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("plan", StringType()),
        StructField("region", StringType()),
        StructField("customer_segment", StringType()),
        StructField("rating", DoubleType()),
        StructField("text", StringType()),
    ]
)

# Landed export lines: everything is text except the landing bookkeeping.
RAW_EXPORT_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType()),
        StructField("source_file", StringType()),
        StructField("received_at", TimestampType()),
        StructField("feedback_id", StringType()),
        StructField("client_ref", StringType()),
        StructField("created_at", StringType()),
        StructField("channel", StringType()),
        StructField("plan", StringType()),
        StructField("region", StringType()),
        StructField("customer_segment", StringType()),
        StructField("rating", StringType()),
        StructField("text", StringType()),
    ]
)

REVIEW_SCHEMA = StructType(
    [
        StructField("rating", DoubleType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("images", ArrayType(StringType())),
        StructField("asin", StringType()),
        StructField("parent_asin", StringType()),
        StructField("user_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("helpful_vote", IntegerType()),
        StructField("verified_purchase", BooleanType()),
    ]
)

# Tweet ids are read as text so that leading zeros and 64-bit ids survive.
TWEET_SCHEMA = StructType(
    [
        StructField("tweet_id", StringType()),
        StructField("author_id", StringType()),
        StructField("inbound", BooleanType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
        StructField("response_tweet_id", StringType()),
        StructField("in_response_to_tweet_id", StringType()),
    ]
)

FEEDBACK_SCHEMA = StructType(
    [
        StructField("feedback_id", StringType(), False),
        StructField("created_at", TimestampType()),
        StructField("feedback_date", DateType()),
        StructField("feedback_week", DateType()),
        StructField("feedback_month", StringType()),
        StructField("channel", StringType()),
        StructField("plan", StringType()),
        StructField("region", StringType()),
        StructField("customer_segment", StringType()),
        StructField("rating", IntegerType()),
        StructField("nps_group", StringType()),
        StructField("text", StringType()),
        StructField("clean_text", StringType()),
        StructField("word_count", IntegerType()),
    ]
)

FEEDBACK_COLUMNS = [f.name for f in FEEDBACK_SCHEMA.fields]

ANALYSIS_COLUMNS = [
    "feedback_id",
    "sentiment_label",
    "sentiment_score",
    "sentiment_confidence",
    "topic_id",
    "complaint_category",
    "is_complaint",
]

MODEL_RUN_COLUMNS = [
    "run_id",
    "run_at",
    "model_name",
    "n_train",
    "n_test",
    "accuracy",
    "macro_f1",
    "metrics_json",
]
