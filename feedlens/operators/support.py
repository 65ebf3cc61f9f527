"""Support tweets: how reliably and fast operators answer, and what customers say."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import mask_pii
from feedlens.functions.timestamps import parse_tweet_time
from feedlens.operators import sentiment
from feedlens.operators.links import components
from feedlens.operators.preprocess import preprocess
from feedlens.operators.taxonomy import categorize
from feedlens.session import computed_once
from feedlens.sources.ingest import OPERATOR_HANDLES, brand_pattern, map_tweets


def questions(tweets: DataFrame, handles: Sequence[str] = OPERATOR_HANDLES) -> DataFrame:
    """(operator, tweet_id, asked_at): thread-opening tweets from customers, per operator addressed.

    A tweet crawled more than once counts once, from its earliest time.
    """
    addressed = F.array(*[F.when(F.col("text").rlike(brand_pattern([h])), F.lit(h)) for h in handles])
    return (
        tweets.filter(F.col("inbound") & F.col("in_response_to_tweet_id").isNull())
        .select("tweet_id", parse_tweet_time("created_at").alias("at"), F.explode(F.array_compact(addressed)).alias("operator"))
        .filter(F.col("at").isNotNull())
        .groupBy("operator", "tweet_id")
        .agg(F.min("at").alias("asked_at"))
    )


def first_replies(tweets: DataFrame, asked: DataFrame, handles: Sequence[str] = OPERATOR_HANDLES) -> DataFrame:
    """(operator, tweet_id, answered_at): an operator's first reply that isn't earlier than the question.

    Repeated replies are combined before the join, and the first one again
    right after it, so a question with very many replies stays small.
    """
    names = F.create_map(*[F.lit(x) for h in handles for x in (h.lower(), h)])
    replies = (
        tweets.filter(~F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull())
        .select(
            names[F.lower("author_id")].alias("operator"),
            F.col("in_response_to_tweet_id").alias("tweet_id"),
            parse_tweet_time("created_at").alias("at"),
        )
        .filter(F.col("operator").isNotNull() & F.col("at").isNotNull())
        .distinct()
    )
    return (
        replies.join(asked, ["operator", "tweet_id"])
        .filter(F.col("at") >= F.col("asked_at"))
        .groupBy("operator", "tweet_id")
        .agg(F.min("at").alias("answered_at"))
    )


def response_times(tweets: DataFrame, handles: Sequence[str] = OPERATOR_HANDLES) -> DataFrame:
    """Questions, answered share and median minutes to the first reply, per operator and month."""
    asked = questions(tweets, handles)
    both = asked.join(first_replies(tweets, asked, handles), ["operator", "tweet_id"], "left")
    seconds = F.unix_seconds("answered_at") - F.unix_seconds("asked_at")
    return (
        both.groupBy("operator", F.date_format("asked_at", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count("answered_at").alias("answered"),
            (F.median(seconds) / 60).alias("median_minutes"),
        )
        .select(
            "operator",
            "month",
            "questions",
            "answered",
            (F.col("answered") * 100.0 / F.col("questions")).alias("answered_share"),
            "median_minutes",
        )
        .orderBy("operator", "month")
    )


def _with_position(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``position`` (1, 2, ...) in the group.

    Ranges of the order are numbered on their own and then moved behind the
    earlier ones, so a group with very many rows is spread over many tasks.
    """
    dealt = computed_once(rows.repartitionByRange(F.col(group), *order).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(group, "range").count().select(group, "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return dealt.withColumn("place", place).join(ranges, [group, "range"]).withColumn("position", F.col("before") + F.col("place"))


def conversations(tweets: DataFrame) -> DataFrame:
    """All tweets in reading order, each in the conversation that replies connect it to.

    Replies to the same tweet belong together even if that tweet wasn't
    collected.  A conversation is named after its smallest collected tweet; of
    equal rows one stays.
    """
    replies = tweets.select(F.col("tweet_id").alias("a"), F.col("in_response_to_tweet_id").alias("b"))
    roots = components(replies.dropna()).withColumnRenamed("node", "tweet_id")
    rows = tweets.select(
        "tweet_id",
        parse_tweet_time("created_at").alias("created_at"),
        F.when(~F.col("inbound"), F.col("author_id")).alias("operator"),
        mask_pii("text").alias("text"),
    ).distinct()
    rows = rows.join(roots, "tweet_id", "left").withColumn("root", F.coalesce("root", "tweet_id"))
    order = [F.asc_nulls_last("created_at"), F.asc("tweet_id"), F.asc_nulls_first("operator"), F.asc("text")]
    placed = _with_position(rows, "root", order)
    names = placed.groupBy("root").agg(F.min("tweet_id").alias("conversation_id"))
    return placed.join(names, "root").select("conversation_id", "position", "tweet_id", "created_at", "operator", "text")


def cleaned_tweets(tweets: DataFrame) -> DataFrame:
    """Customers' tweets to the operators, cleaned and de-duplicated like other feedback.

    Tweets have no landing position; the earliest stays, then the one first by
    text and id.
    """
    place = F.struct("created_at", "text", "feedback_id").alias("ingest_seq")
    return preprocess(map_tweets(tweets).select(place, "*"))


def analyse_tweets(tweets: DataFrame, model: PipelineModel) -> DataFrame:
    """Sentiment, complaint flag and complaint category of every cleaned tweet.

    Tweets carry no rating, so a negative label alone makes a complaint.
    """
    scored = sentiment.predict(model, cleaned_tweets(tweets).select("feedback_id", "created_at", "text", "clean_text"))
    return scored.select(
        "feedback_id",
        "created_at",
        "text",
        "clean_text",
        "sentiment_label",
        "sentiment_score",
        "sentiment_confidence",
        categorize("clean_text").alias("complaint_category"),
        (F.col("sentiment_label") == "negative").cast("int").alias("is_complaint"),
    )
