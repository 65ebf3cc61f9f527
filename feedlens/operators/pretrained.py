"""Sentiment models trained elsewhere, applied to feedback they have never seen.

A saved classifier is loaded from a path and scores with Spark ML.  By default
it is trained on product reviews, whose ratings label their texts
(:func:`train_on_reviews`).

Other models plug in through :func:`score_texts`: a factory that runs once per
Python worker and returns a function from a list of texts to an ``(n, 3)``
array of class probabilities (negative, neutral, positive).  Texts travel in
Arrow batches and are scored ``batch_size`` at a time, so a neural model, such
as an ONNX export, gets vectorised inputs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.ratings import rating_sentiment
from feedlens.functions.text import clean_text
from feedlens.operators import evaluation, sentiment, split

Scorer = Callable[[Sequence[str]], np.ndarray]


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """(label, clean_text) of rated reviews, labelled like feedback."""
    rated = reviews.filter(F.col("rating").isNotNull())
    return rated.select(rating_sentiment("rating").alias("label"), clean_text("text").alias("clean_text"))


def train_on_reviews(reviews: DataFrame, path: str) -> str:
    """Fit a sentiment classifier on rated reviews and save it at ``path``, which is returned."""
    sentiment.save_model(sentiment.fit(labelled_reviews(reviews)), path)
    return path


def score_with_model(feedback: DataFrame, path: str) -> DataFrame:
    """(feedback_id, sentiment columns) of feedback, by the classifier saved at ``path``."""
    scored = sentiment.predict(sentiment.load_model(path), feedback.select("feedback_id", "clean_text"))
    return scored.drop("clean_text")


def compare_models(labelled: DataFrame, pretrained_path: str, store: str) -> DataFrame:
    """A saved classifier against one trained on this feedback, on the same hold-out.

    ``labelled`` holds feedback_id, label and clean_text.  Every predicted label
    is stored below ``store``, one folder per model; accuracy and macro-F1 are
    worked out from there.  ``seconds`` is the time that scoring and storing took.
    """
    spark = labelled.sparkSession
    sides = split.stratified_split(labelled)
    test = sides.filter("side = 'test'").drop("side")
    models: dict[str, PipelineModel] = {
        sentiment.MODEL_NAME: sentiment.fit(sides.filter("side = 'train'").drop("side")),
        "pretrained": sentiment.load_model(pretrained_path),
    }
    reports = []
    for name, model in models.items():
        folder = f"{store.rstrip('/')}/model_name={name}"
        start = time.monotonic()
        predicted = sentiment.predict(model, test).select(
            "feedback_id", F.col("label").alias("actual"), F.col("sentiment_label").alias("predicted")
        )
        predicted.write.parquet(folder)
        seconds = time.monotonic() - start
        confusion = evaluation.confusion_matrix(spark.read.parquet(folder))
        report = evaluation.classification_report(confusion)
        figure = lambda label: F.max(F.when(F.col("label") == label, F.col("f1_score")))
        n_test = spark.read.parquet(folder).count()
        reports.append(
            report.agg(
                F.lit(name).alias("model_name"),
                F.lit(n_test).cast("long").alias("n_test"),
                figure("accuracy").alias("accuracy"),
                figure("macro avg").alias("macro_f1"),
                F.lit(seconds).alias("seconds"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def score_texts(
    df: DataFrame,
    scorer_factory: Callable[[], Scorer],
    text_col: str = "clean_text",
    key: str = "feedback_id",
    batch_size: int = 32,
) -> DataFrame:
    """(key, sentiment_label, sentiment_score, sentiment_confidence) per row.

    label = class of the largest probability (ties: negative, neutral,
    positive), score = P(positive) - P(negative), confidence = the largest
    probability; both rounded to 4 decimals.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        labels = np.array(["negative", "neutral", "positive"])
        for b in batches:
            texts = b[text_col].fillna("").tolist()
            parts = [scorer(texts[i : i + batch_size]) for i in range(0, len(texts), batch_size)]
            probs = np.vstack(parts) if parts else np.zeros((0, 3))
            best = probs.argmax(axis=1) if len(probs) else np.zeros(0, dtype=int)
            yield pd.DataFrame(
                {
                    key: b[key].values,
                    "sentiment_label": labels[best],
                    "sentiment_score": np.round(probs[:, 2] - probs[:, 0], 4),
                    "sentiment_confidence": np.round(probs.max(axis=1) if len(probs) else probs[:, 0], 4),
                }
            )

    schema = (
        f"{key} string, sentiment_label string, sentiment_score double, sentiment_confidence double"
    )
    return df.select(key, text_col).mapInPandas(run, schema)
