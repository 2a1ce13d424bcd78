"""Learn how likely a user is to click a banner, and score impressions.

The chance comes from how active the user was, how much the banner was used, and what the two had to do with
each other.  The model and these counts are stored, so that later impressions are scored without learning again.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.operators.joins import hot_keys, lookup
from adstar.plans.enrichment import attributed_clicks
from adstar.session import materialize, scratch_dir
from adstar.sources.tables import Tables

# Days with impressions that are scored, and as many before them whose clicks are learned from.
DAYS = 14
COUNTS = {"user": ["user_sk"], "banner": ["banner_sk"], "pair": ["user_sk", "banner_sk"]}
FEATURES = [f"{name}_{what}" for name in COUNTS for what in ("events", "clicks")]


def _impressions(facts: DataFrame) -> DataFrame:
    shown = facts.where("event_name = 'impression' and user_sk is not null and banner_sk is not null and event_timestamp is not null")
    return shown.select("event_id", "user_sk", "banner_sk", F.col("event_timestamp").alias("shown_at"))


def _latest_days(impressions: DataFrame) -> DataFrame:
    """The impressions of the latest ``DAYS`` dates that have any."""
    day = F.to_date("shown_at")
    first = impressions.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(DAYS).agg(F.min("day")).first()[0]
    return impressions.where(day >= F.lit(first).cast("date"))


def _with_clicked(impressions: DataFrame, facts: DataFrame) -> DataFrame:
    """Whether a click among ``facts`` goes back to each impression."""
    keys = ["user_sk", "banner_sk", "shown_at"]
    clicked = attributed_clicks(facts).where("impression_at is not null").withColumnRenamed("impression_at", "shown_at")
    clicked = clicked.select(*keys).distinct().withColumn("clicked", F.lit(True))
    return impressions.join(clicked, keys, "left").fillna(False, ["clicked"])


def _store_counts(facts: DataFrame, path: str) -> None:
    """Store events and clicks per user, banner, and both."""
    pairs = facts.where("user_sk is not null and banner_sk is not null").groupBy("user_sk", "banner_sk")
    pairs = materialize(pairs.agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == "click").alias("clicks")), "pair_counts")
    for name, keys in COUNTS.items():
        pairs.groupBy(*keys).agg(*[F.sum(c).alias(f"{name}_{c}") for c in ("events", "clicks")]).write.parquet(f"{path}/{name}")


def _features(impressions: DataFrame, path: str) -> DataFrame:
    """Impressions with the logarithms of the counts stored in ``path``; unknown users and banners count 0."""
    rows, hot = impressions, hot_keys(impressions, COUNTS)
    for name, keys in COUNTS.items():
        counts = impressions.sparkSession.read.parquet(f"{path}/{name}")
        rows = lookup(rows, {k: k for k in keys}, counts, [f"{name}_events", f"{name}_clicks"], ["event_id", "shown_at"], hot[name])
    rows = rows.withColumns({f: F.log1p(F.coalesce(f, F.lit(0)).cast("double")) for f in FEATURES})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).drop(*FEATURES)


def learn_clicks(facts: DataFrame, model_dir: str) -> None:
    """Learn from all ``facts`` and store the model in ``model_dir``, a new folder.

    Clicks on the latest days are explained by the counts of the time before.  The stored counts are those
    of all facts.  Without any impression there is nothing to learn, and no model is stored.
    """
    _store_counts(facts, f"{model_dir}/counts")
    recent = materialize(_latest_days(_impressions(facts)), "recent_impressions")
    start = recent.agg(F.to_date(F.min("shown_at"))).first()[0]
    if start is None:
        return
    earlier = scratch_dir(facts.sparkSession, "earlier_counts")
    _store_counts(facts.where(F.col("event_timestamp") < F.lit(start)), earlier)
    examples = _features(_with_clicked(recent, facts), earlier).select("features", F.col("clicked").cast("double").alias("label"))
    LogisticRegression(regParam=1e-4).fit(examples).save(f"{model_dir}/model")


def click_chances(impressions: DataFrame, model_dir: str) -> DataFrame:
    """Impressions with ``click_chance`` by the stored model."""
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    scored = model.transform(_features(impressions, f"{model_dir}/counts"))
    return scored.select(*impressions.columns, vector_to_array("probability")[1].alias("click_chance"))


def click_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The impressions of the latest 14 days, whether each was clicked, and the chance given to it beforehand."""
    facts, model_dir = Tables(spark, tables_dir).wh_events, scratch_dir(spark, "click_model")
    latest = materialize(_latest_days(_impressions(facts)), "latest_impressions")
    start = latest.agg(F.to_date(F.min("shown_at"))).first()[0]
    known = facts.where(F.col("event_timestamp") < F.lit(start).cast("date"))
    shown = _with_clicked(latest, facts)
    if _impressions(known).isEmpty():
        scored = shown.withColumn("click_chance", F.lit(0.0))
    else:
        learn_clicks(known, model_dir)
        scored = click_chances(shown, model_dir)
    return scored.select("event_id", "user_sk", "banner_sk", "shown_at", "clicked", "click_chance")
