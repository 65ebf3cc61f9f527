"""Named jobs: one function per query, taking ``(spark, base)``.

``base`` is the folder of a feedback store (one Parquet dataset per table).
Each job reads the tables it needs lazily, applies the library operators with
their default parameters and returns the result DataFrame without running it,
so callers decide whether to show, write or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.sql import register_functions, review_report
from feedlens.operators import (
    anomalies,
    categories,
    clusters,
    dashboard,
    emerging,
    enrich,
    evaluation,
    kpis,
    model_runs,
    narrative,
    phrases,
    preprocess,
    pretrained,
    quality,
    segments,
    sentiment,
    split,
    support,
    taxonomy,
    topics,
)
from feedlens.plans import batch, daily, load, refresh
from feedlens.plans.tables import VersionedTables
from feedlens.session import computed_once, ensure_utc, scratch_path
from feedlens.sources import ingest, store
from feedlens.streaming import daily_counts, landing


def analysed_frame(spark: SparkSession, base: str) -> DataFrame:
    """Stored feedback joined with its analysis rows."""
    ensure_utc(spark)
    return enrich.analysed(store.feedback(spark, base), store.feedback_analysis(spark, base))


def register_views(spark: SparkSession, base: str) -> None:
    """Temporary views for SQL users: the stored tables plus ``feedback_full``.

    ``spark.sql("SELECT ... FROM feedback_full WHERE feedback_date >= ...")``
    then gets the same pushdown as the DataFrame operators.  The row rules,
    such as ``mask_pii(text)``, are registered as functions too.
    """
    ensure_utc(spark)
    register_functions(spark)
    for name in store.STORED_TABLES + store.LANDED_TABLES:
        store.read_table(spark, base, name).createOrReplaceTempView(name)
    full_frame(spark, base).createOrReplaceTempView("feedback_full")


def full_frame(spark: SparkSession, base: str) -> DataFrame:
    """The enriched feedback view (analysed rows plus topic label)."""
    ensure_utc(spark)
    return enrich.feedback_full(
        store.feedback(spark, base),
        store.feedback_analysis(spark, base),
        store.topics(spark, base),
    )


def _written(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """``df`` written as Parquet to ``output``, or else to a fresh folder, and read back."""
    folder = output or scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _store_at(spark: SparkSession, output: str | None) -> VersionedTables:
    """The store that a job writes to: ``output``, or else a fresh folder."""
    return VersionedTables(spark, output or scratch_path(spark, "feedback-store"))


# ------------------------------------------------------------------ KPIs


def kpi_summary(spark: SparkSession, base: str, report: str | None = None) -> DataFrame:
    """Headline KPIs in percent, also written as a JSON report.

    Volume, mean rating, CSAT, NPS over rated rows, negative and complaint
    share, mean sentiment.
    """
    summary = computed_once(kpis.kpi_summary(analysed_frame(spark, base)))
    batch.write_json_report(summary, report or scratch_path(spark, "kpi-report"))
    return summary


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per month: volume, mean rating, mean sentiment, complaints and NPS over rated rows."""
    return kpis.monthly_trend(analysed_frame(spark, base))


def kpi_overview(spark: SparkSession, base: str) -> DataFrame:
    """Store KPIs as fractions with NPS over all rows (NULL groups in the divisor)."""
    return kpis.kpi_overview(analysed_frame(spark, base))


def monthly_trend_store(spark: SparkSession, base: str) -> DataFrame:
    """Per month of the store: volume, means, complaints and NPS over all rows."""
    return kpis.monthly_trend_store(analysed_frame(spark, base))


def kpi_month_delta(spark: SparkSession, base: str) -> DataFrame:
    """Change of mean rating, CSAT, NPS and negative share between the last two months present."""
    return kpis.kpi_month_delta(dashboard.selection(full_frame(spark, base)))


# ------------------------------------------------------------ categories


def category_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Complaint drivers: complaints, mean rating and percent of all complaints per category."""
    return categories.category_breakdown(analysed_frame(spark, base))


def complaints_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Complaint count and mean rating per stored complaint category."""
    return categories.complaints_by_category(analysed_frame(spark, base))


def category_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Complaint counts per (month, category) that occurs."""
    return categories.category_by_month(analysed_frame(spark, base))


def category_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per category in the last two months present, with percent change."""
    return categories.category_month_over_month(analysed_frame(spark, base))


def category_month_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per category x month as a full zero-filled grid."""
    return categories.category_month_matrix(dashboard.selection(full_frame(spark, base)))


# -------------------------------------------------------------- segments


def segment_table(spark: SparkSession, base: str) -> DataFrame:
    """Volume, mean rating, negative percent and NPS per customer segment, least satisfied first."""
    return segments.segment_table(analysed_frame(spark, base))


def segment_table_by_region_plan(spark: SparkSession, base: str) -> DataFrame:
    """The segment table per region and plan."""
    return segments.segment_table(analysed_frame(spark, base), ["region", "plan"])


def segment_satisfaction(spark: SparkSession, base: str) -> DataFrame:
    """Satisfaction per (segment, plan) with fractions and NPS over all rows."""
    return segments.segment_satisfaction(analysed_frame(spark, base))


def channel_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Feedback counts per (channel, sentiment label)."""
    return segments.channel_sentiment(analysed_frame(spark, base))


def complaint_share_channel_month(spark: SparkSession, base: str) -> DataFrame:
    """Percent of feedback that is a complaint, per month and channel."""
    return segments.complaint_share_channel_month(analysed_frame(spark, base))


def complaint_rating_by_plan(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of complaints versus other feedback per plan."""
    return segments.complaint_rating_by_plan(analysed_frame(spark, base))


def negative_vs_churn_risk(spark: SparkSession, base: str) -> DataFrame:
    """2x2 counts of churn-risk segment vs negative sentiment and their correlation."""
    return segments.negative_vs_segment(analysed_frame(spark, base), "churn_risk")


def region_nps_drop(spark: SparkSession, base: str) -> DataFrame:
    """The ten regions whose NPS fell most between the last two months present."""
    return segments.region_nps_drop(analysed_frame(spark, base))


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of stored ratings with share and rating-derived label."""
    return segments.rating_distribution(store.feedback(spark, base))


def nps_mix_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Percent of promoters, passives and detractors per customer segment."""
    return segments.nps_mix_by_dimension(dashboard.selection(full_frame(spark, base)))


# ------------------------------------------------------------- dashboard


def feedback_full(spark: SparkSession, base: str) -> DataFrame:
    """The enriched feedback view: stored feedback, its analysis and topic label."""
    return full_frame(spark, base)


def dashboard_selection(spark: SparkSession, base: str) -> DataFrame:
    """The enriched view narrowed by the (default: empty) dashboard filters."""
    return dashboard.selection(full_frame(spark, base))


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of each dimension plus first and last feedback date."""
    return dashboard.filter_options(analysed_frame(spark, base))


def sentiment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Negative, neutral and positive counts of the selection, always three rows."""
    return dashboard.sentiment_distribution(dashboard.selection(full_frame(spark, base)))


def channel_sentiment_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of each sentiment label per channel."""
    return dashboard.channel_sentiment_share(dashboard.selection(full_frame(spark, base)))


def weekly_sentiment_volume(spark: SparkSession, base: str) -> DataFrame:
    """Feedback volume per Monday week and sentiment label."""
    return dashboard.weekly_sentiment_volume(dashboard.selection(full_frame(spark, base)))


def daily_complaints(spark: SparkSession, base: str) -> DataFrame:
    """Feedback and complaint counts per day present."""
    return dashboard.daily_complaints(analysed_frame(spark, base))


def topic_overview(spark: SparkSession, base: str) -> DataFrame:
    """Every topic with assigned analysis rows, mean sentiment and negative fraction."""
    return dashboard.topic_overview(store.topics(spark, base), store.feedback_analysis(spark, base))


def topic_counts_in_selection(spark: SparkSession, base: str) -> DataFrame:
    """Topic overview plus the selected rows carrying each topic label."""
    overview = topic_overview(spark, base)
    return dashboard.topic_counts_in_selection(
        overview, dashboard.selection(full_frame(spark, base))
    )


def topic_month_trend(spark: SparkSession, base: str) -> DataFrame:
    """Complaints and mean sentiment per month and complaint topic."""
    return dashboard.topic_month_trend(dashboard.selection(full_frame(spark, base)))


def repeat_contact_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival month, identified customers and the share who wrote more than once."""
    ensure_utc(spark)
    return quality.repeat_contact_rate(store.feedback_raw(spark, base))


def search_feedback_text(spark: SparkSession, base: str, export: str | None = None) -> DataFrame:
    """Explorer: the newest 1000 selected rows (no text query by default); all matches are exported as CSV."""
    selected = dashboard.selection(full_frame(spark, base))
    dashboard.export_csv(dashboard.search_matches(selected), export or scratch_path(spark, "matches"))
    return dashboard.search_feedback_text(selected)


def negative_examples_for_month(spark: SparkSession, base: str) -> DataFrame:
    """The five most negative texts of the latest month."""
    return dashboard.negative_examples_for_month(analysed_frame(spark, base))


def topic_examples(spark: SparkSession, base: str) -> DataFrame:
    """Examples of the topic with the smallest id (the label is a parameter)."""
    topics = store.topics(spark, base)
    first = topics.orderBy("topic_id").select("topic_label").limit(1).collect()
    label = first[0][0] if first else ""
    return dashboard.topic_examples(dashboard.selection(full_frame(spark, base)), label)


def topic_examples_by_id(spark: SparkSession, base: str, topic_id: int | None = None) -> DataFrame:
    """Up to eight feedback rows of one topic, or of each, chosen by id rather than label."""
    return dashboard.topic_examples_by_id(dashboard.selection(full_frame(spark, base)), topic_id)


# ------------------------------------------------------- ingest and cleaning


def _exports(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return ingest.map_exports(store.spread(store.feedback_raw(spark, base)))


def ingest_feedback_exports(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Landed export lines as a table of canonical columns with typed time and rating."""
    return _written(_exports(spark, base), "exports", output)


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    reviews = store.product_reviews(spark, base)
    unit = ingest.epoch_unit(reviews)
    return ingest.map_reviews(store.spread(ingest.row_identity(reviews)), unit)


def ingest_product_reviews(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Review dump lines as a table of canonical rows with epoch times and stable ids."""
    return _written(_reviews(spark, base), "reviews", output)


def _tweets(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return ingest.map_tweets(store.spread(store.support_tweets(spark, base)))


def ingest_support_tweets(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Inbound tweets to the operator accounts as a table of canonical rows."""
    return _written(_tweets(spark, base), "tweets", output)


def unify_feedback_sources(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One table with the canonical rows of all three sources, tagged by source."""
    sources = (rows(spark, base) for rows in (_exports, _reviews, _tweets))
    return _written(ingest.unify_sources(*sources), "all-sources", output)


def preprocess_feedback(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Landed lines validated, masked, de-duplicated and enriched into a table of cleaned rows."""
    return _written(preprocess.preprocess(_exports(spark, base)), "cleaned-feedback", output)


def upsert_feedback_store(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The stored feedback table after merging the cleaned landed batch; what the merge rejects is set aside."""
    tables = _store_at(spark, output)
    accepted, quarantined = preprocess.split_batch(preprocess_feedback(spark, base))
    tables.write("quarantine", quarantined)
    tables.write("feedback", preprocess.merge_feedback(store.feedback(spark, base), accepted))
    return tables.read("feedback")


def daily_merge_history(spark: SparkSession, base: str) -> DataFrame:
    """Daily runs over the landing history into a fresh store: what every run changed."""
    ensure_utc(spark)
    tables = VersionedTables(spark, scratch_path(spark, "daily-runs"))
    return daily.merge_days(store.feedback_raw(spark, base), tables, store.feedback(spark, base))


def load_feedback_store(spark: SparkSession, base: str) -> DataFrame:
    """The result tables loaded into a fresh store that keeps its declared rules: row counts per table."""
    ensure_utc(spark)
    return load.load_tables(
        spark,
        VersionedTables(spark, scratch_path(spark, "feedback-store")),
        store.feedback(spark, base),
        store.topics(spark, base),
        store.feedback_analysis(spark, base),
        store.model_runs(spark, base),
    )


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of landed lines and of what cleaning removed."""
    canonical = _exports(spark, base)
    return preprocess.quality_profile(canonical, preprocess.preprocess(canonical))


# ------------------------------------------------------------- anomalies


def complaint_rows(spark: SparkSession, base: str) -> DataFrame:
    return enrich.complaints(analysed_frame(spark, base))


def complaint_anomalies_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily complaint counts with robust rolling baseline, z-score and flag."""
    return anomalies.detect_anomalies(complaint_rows(spark, base), "day")


def complaint_anomalies_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly (Sunday-labelled) complaint counts with robust z-scores."""
    return anomalies.detect_anomalies(complaint_rows(spark, base), "week")


def complaint_anomalies_by_region(spark: SparkSession, base: str) -> DataFrame:
    """The daily anomaly rule on each region's own series."""
    return anomalies.detect_anomalies(complaint_rows(spark, base), "day", by=["region"])


def anomaly_drilldown(spark: SparkSession, base: str) -> DataFrame:
    """Top categories and regions of the five strongest daily spikes."""
    return anomalies.anomaly_drilldown(complaint_rows(spark, base), "day")


# -------------------------------------------------------- text analytics


def complaint_documents(spark: SparkSession, base: str) -> DataFrame:
    return phrases.complaint_documents(analysed_frame(spark, base))


def recurring_problems(spark: SparkSession, base: str) -> DataFrame:
    """The most mentioned two- and three-word complaint phrases, overlaps pruned."""
    return phrases.recurring_problems(complaint_documents(spark, base))


def term_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Pruned complaint vocabulary of word 1- and 2-grams with counts."""
    return phrases.term_document_frequency(complaint_documents(spark, base))


def tfidf_term_weights(spark: SparkSession, base: str) -> DataFrame:
    """Long-form L2-normalised tf-idf weights per complaint and term."""
    return phrases.tfidf_weights(complaint_documents(spark, base))


def approx_recurring_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Frequent complaint phrases with error-bounded counts."""
    return phrases.approx_recurring_phrases(complaint_documents(spark, base))


def topic_label_from_terms(spark: SparkSession, base: str) -> DataFrame:
    """Readable label per topic from its ranked terms."""
    return phrases.topic_labels(store.topics(spark, base))


def complaint_categories(spark: SparkSession, base: str) -> DataFrame:
    """Keyword-taxonomy category of every stored feedback text."""
    return taxonomy.complaint_categories(store.spread(store.feedback(spark, base)))


def taxonomy_keyword_impact(spark: SparkSession, base: str) -> DataFrame:
    """What each keyword of the complaint taxonomy contributes, dead and misleading ones included."""
    texts = store.spread(store.feedback(spark, base))
    return taxonomy.keyword_impact(enrich.analysed(texts, store.feedback_analysis(spark, base)))


def emerging_complaint_terms(spark: SparkSession, base: str) -> DataFrame:
    """Per month the words and word pairs whose share of complaints rose sharply."""
    return emerging.emerging_terms(analysed_frame(spark, base))


def support_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Questions, answered share and median first-reply time per operator and month."""
    ensure_utc(spark)
    return support.response_times(store.support_tweets(spark, base))


def support_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Support tweets put together into conversations, from the first question to the last answer."""
    ensure_utc(spark)
    return support.conversations(store.spread(store.support_tweets(spark, base)))


def review_report_sql(spark: SparkSession, base: str) -> DataFrame:
    """Volume, personal data and promoter score of raw reviews per category, in plain SQL."""
    return review_report(store.spread(store.product_reviews(spark, base)))


# ------------------------------------------------- quality and evaluation


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking the store's keys, references, rating check and not-null rules."""
    return quality.constraint_violations(
        store.feedback(spark, base),
        store.feedback_analysis(spark, base),
        store.topics(spark, base),
        store.model_runs(spark, base),
    )


def sentiment_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stored labels vs rating-derived labels as a 3x3 count grid."""
    return evaluation.confusion_matrix(evaluation.label_pairs(analysed_frame(spark, base)))


def sentiment_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support per class with averages."""
    return evaluation.classification_report(sentiment_confusion_matrix(spark, base))


def model_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The stored evaluation JSON of each model run, one row per report entry."""
    return model_runs.model_run_metrics(store.model_runs(spark, base))


def latest_model_run(spark: SparkSession, base: str) -> DataFrame:
    """The model run with the greatest run time."""
    return model_runs.latest_model_run(store.model_runs(spark, base))


def stratified_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Exactly stratified 80/20 train/test sides of the rated feedback."""
    return split.stratified_split(split.labelled_rows(store.feedback(spark, base)))


# ------------------------------------------------------------- narrative

DEFAULT_QUESTION = "What changed last month?"


def summarize_findings(spark: SparkSession, base: str, report: str | None = None) -> DataFrame:
    """The written findings of the analysed feedback, also written as a markdown report."""
    findings = computed_once(narrative.ordered_findings(analysed_frame(spark, base)))
    batch.write_markdown_report(findings, report or scratch_path(spark, "summary"))
    return findings.orderBy("pos").drop("pos")


def question_period(spark: SparkSession, base: str) -> DataFrame:
    """The period a default question asks about and the rows in scope."""
    return narrative.question_period(analysed_frame(spark, base), DEFAULT_QUESTION)


def answer_question(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based answer to a default question (findings of its period)."""
    return narrative.answer_question(analysed_frame(spark, base), DEFAULT_QUESTION)


def insight_context(spark: SparkSession, base: str) -> DataFrame:
    """Text context sections for an assistant question."""
    return narrative.insight_context(analysed_frame(spark, base))


def monthly_briefings(spark: SparkSession, base: str) -> DataFrame:
    """A briefing per month, also written as one text file each."""
    briefings = computed_once(narrative.monthly_briefings(analysed_frame(spark, base)))
    narrative.write_briefings(briefings, scratch_path(spark, "briefings"))
    return briefings.drop("title")


# ----------------------------------------------------------------- models


def train_sentiment_model(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Train, evaluate on the hold-out and refit; returns the row added to the run log.

    The model is saved in ``models/<run_id>`` of the output store, whose run log
    starts with the stored runs.
    """
    tables = _store_at(spark, output)
    model, run = sentiment.train_and_evaluate(store.spread(store.feedback(spark, base)))
    if not tables.exists("model_runs"):
        tables.write("model_runs", store.model_runs(spark, base))
    tables.append("model_runs", run)
    sentiment.save_model(model, f"{tables.root}/models/{run.first().run_id}")
    return run


def sentiment_top_terms(spark: SparkSession, base: str) -> DataFrame:
    """Highest-coefficient terms per sentiment class of a fitted model."""
    labelled = sentiment.labelled_feedback(store.spread(store.feedback(spark, base)))
    model = sentiment.fit(labelled)
    rows = sentiment.top_terms(model, 15)
    return spark.createDataFrame(rows, "label string, rank int, term string, coefficient double")


def _review_model(spark: SparkSession, base: str) -> str:
    """Path of a sentiment model trained on the rated reviews and saved."""
    ensure_utc(spark)
    reviews = store.spread(store.product_reviews(spark, base))
    return pretrained.train_on_reviews(reviews, scratch_path(spark, "review-model"))


def pretrained_sentiment_scoring(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Sentiment of stored texts by a saved model, by default one trained on the reviews."""
    feedback = store.spread(store.feedback(spark, base).select("feedback_id", "clean_text"))
    return pretrained.score_with_model(feedback, model_path or _review_model(spark, base))


def analyze_support_tweets(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Sentiment, complaint flag and category of customers' tweets, written as a table.

    The sentiment model is loaded from ``model_path``; without one it is
    trained on the rated reviews first.
    """
    model = sentiment.load_model(model_path or _review_model(spark, base))
    folder = scratch_path(spark, "tweet-analysis")
    support.analyse_tweets(store.spread(store.support_tweets(spark, base)), model).write.parquet(folder)
    return spark.read.parquet(folder)


def compare_sentiment_models(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Accuracy, macro-F1 and scoring time of a saved model and of the trained classifier."""
    labelled = sentiment.labelled_feedback(store.spread(store.feedback(spark, base)))
    return pretrained.compare_models(
        labelled, model_path or _review_model(spark, base), scratch_path(spark, "compared-labels")
    )


def fit_complaint_topics(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The new topics table, from distributed NMF on complaint tf-idf; each complaint's topic is stored beside it."""
    tables = _store_at(spark, output)
    topic_table, assignment = topics.fit_topics(complaint_documents(spark, base))
    tables.write("complaint_topics", assignment)
    tables.write("topics", topic_table)
    return tables.read("topics").orderBy("topic_id")


def embedding_topic_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Complaint clusters from text embeddings with outliers and distinctive terms."""
    topic_table, _ = clusters.cluster_topics(complaint_documents(spark, base))
    return topic_table


def build_feedback_analysis(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The new per-row analysis table, stored with the topics that its rows refer to."""
    tables = _store_at(spark, output)
    batch.write_analysis(tables, store.spread(store.feedback(spark, base)))
    return tables.read("feedback_analysis")


def refresh_feedback_analysis(
    spark: SparkSession, base: str, output: str | None = None, model_path: str | None = None
) -> DataFrame:
    """The analysis after the landed batch was merged: only new and changed rows are scored.

    The sentiment model is loaded from ``model_path``; without one it is
    trained on the stored feedback first.  The merged feedback and its analysis
    are written to the output store.
    """
    tables = _store_at(spark, output)
    merged = upsert_feedback_store(spark, base, tables.root)
    if not model_path:
        model_path = f"{tables.root}/models/{train_sentiment_model(spark, base, tables.root).first().run_id}"
    renewed = computed_once(
        refresh.refreshed_analysis(
            merged,
            store.feedback(spark, base),
            store.feedback_analysis(spark, base),
            store.topics(spark, base),
            sentiment.load_model(model_path),
        )
    )
    tables.write("feedback_analysis", renewed.drop("action"))
    return renewed


def recategorize_analysis(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Rows per old and new complaint category after the taxonomy has been applied anew."""
    renewed = taxonomy.recategorized(store.feedback_analysis(spark, base), store.feedback(spark, base))
    tables = _store_at(spark, output)
    changed = computed_once(renewed)
    tables.write("feedback_analysis", changed.drop("old_category"))
    return taxonomy.category_moves(changed)


def _landing(base: str) -> str:
    return store.table_path(base, "feedback_raw")


def stream_feedback_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Run the enrichment stream over the landed lines until caught up."""
    ensure_utc(spark)
    root = scratch_path(spark, "stream-enrichment")
    landing.enrichment_stream(spark, _landing(base), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/sink")


def stream_dedup_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines kept by the streaming de-dup with a 7-day horizon."""
    ensure_utc(spark)
    root = scratch_path(spark, "stream-dedup")
    landing.dedup_stream(spark, _landing(base), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/sink")


def stream_daily_complaint_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts as the stream emitted and corrected them, and those of days still open."""
    ensure_utc(spark)
    root = scratch_path(spark, "stream-daily")
    sink, checkpoint = f"{root}/sink", f"{root}/checkpoint"
    daily_counts.counts_stream(spark, _landing(base), sink, checkpoint).awaitTermination()
    return daily_counts.final_counts(spark, sink, checkpoint)


def stream_complaint_anomaly_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Complaint spikes per region that the stream alerted, and those of days still open."""
    ensure_utc(spark)
    root = scratch_path(spark, "stream-alerts")
    history, alerts, checkpoint = (f"{root}/{name}" for name in ("history", "alerts", "checkpoint"))
    daily_counts.alert_stream(spark, _landing(base), history, alerts, checkpoint).awaitTermination()
    return daily_counts.final_alerts(spark, history, alerts, checkpoint)


def feedback_batch_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch run over the landed lines into a fresh store folder."""
    ensure_utc(spark)
    root = scratch_path(spark, "feedback-store")
    return batch.run_batch(
        spark,
        store.feedback_raw(spark, base),
        VersionedTables(spark, f"{root}/tables"),
        f"{root}/reports",
        f"{root}/models",
    )
