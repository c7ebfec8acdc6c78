"""Supervised classification of abusive hosts, trained on analyst verdicts."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import to_epoch_second
from hitwatch.functions.requests import (
    is_failed_login,
    is_page_view,
    is_successful_login,
)
from hitwatch.sources import folders
from hitwatch.sources.tables import materialize

# Fallback score for every host when no model can be trained.
NEUTRAL_SCORE = 0.5
EXAMPLES_PER_TASK = 10_000


def build_host_features(log: DataFrame) -> DataFrame:
    """Return behavioural features per host as `host, features`. The hostname is not used as a feature."""
    status, hits = F.col("status"), F.count("*")
    failed_logins = F.count_if(is_failed_login())
    misses = F.count_if(status.isin(403, 404))
    successful_logins = F.count_if(is_successful_login())
    features = (
        hits,
        failed_logins,
        misses,
        successful_logins,
        failed_logins / hits,
        misses / hits,
        failed_logins / (successful_logins + 1),
        F.count_if(status.between(400, 499)) / hits,
        F.count_if(is_page_view()) / hits,
        F.count_distinct("resource") / hits,
        F.coalesce(F.max("bytes"), F.lit(0)),
        to_epoch_second(F.max("ts")) - to_epoch_second(F.min("ts")),
    )
    return log.groupBy("host").agg(
        F.array(*features).cast("array<double>").alias("features")
    )


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each host as `host, abusive, holdout`."""
    latest_values = [
        F.max_by(name, "label_id").alias(name) for name in ("abusive", "holdout")
    ]
    return labels.filter(F.isnotnull("abusive")).groupBy("host").agg(*latest_values)


def train_abuse_model(examples: DataFrame, model_path: str) -> bool:
    """Fit a random forest to `features, abusive` rows and save it to the new directory `model_path`.

    Returns False without saving a model unless both classes are present.
    """
    num_examples, num_abusive = examples.agg(
        F.count("*"), F.count_if("abusive")
    ).first()
    if num_abusive in (0, num_examples):
        return False
    # The forest samples rows by position, so partition and sort by value to make training deterministic.
    partitioned = examples.repartition(
        num_examples // EXAMPLES_PER_TASK + 1, "features"
    )
    training_df = partitioned.sortWithinPartitions("features", "abusive").select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("abusive").cast("double").alias("label"),
    )
    # Labels are noisy, so require at least three examples per leaf.
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=0
    )
    training_df.persist()
    try:
        classifier.fit(training_df).save(model_path)
    finally:
        training_df.unpersist()
    return True


def score_hosts(hosts: DataFrame, model_path: str) -> DataFrame:
    """Replace the `features` of each row with a `score` from 0 to 1, using a saved model."""
    model = RandomForestClassificationModel.load(model_path)
    scored = model.transform(
        hosts.withColumn("features", array_to_vector(F.col("features")))
    )
    return scored.select(
        *hosts.drop("features").columns,
        vector_to_array(F.col("probability"))[1].alias("score"),
    )


def classify_abusive_hosts(
    log: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on the non-holdout verdicts and score every host, returning `host, abusive, holdout, score`."""
    if folders.exists(log.sparkSession, model_path):
        raise FileExistsError(
            f"Will not replace {model_path}: a model needs a new folder"
        )
    hosts = materialize(
        build_host_features(log).join(get_latest_verdicts(labels), "host", "left")
    )
    if train_abuse_model(hosts.filter("NOT holdout"), model_path):
        return score_hosts(hosts, model_path)
    return hosts.drop("features").withColumn("score", F.lit(NEUTRAL_SCORE))
