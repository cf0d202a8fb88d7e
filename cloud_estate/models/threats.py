"""Train a classifier on analyst reviews to detect hostile flows.

Each flow has a few coarse categorical features. Reviews are aggregated by feature combination
before training, so the model is fitted to a small weighted table regardless of log size.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloud_estate.functions.ports import service_name
from cloud_estate.operators.flows import deduplicate_flows
from cloud_estate.sources.scratch import materialize
from cloud_estate.sources.tables import read_table, write_table

FEATURE_COLUMNS = ("route", "route_service", "route_size", "service_size")
FLAG_THRESHOLD = 0.5

_IS_REVIEWED = "review_label IN ('benign', 'hostile')"
_FEATURE_INPUT_COLUMNS = (
    "direction",
    "protocol",
    "src_tag",
    "dst_tag",
    "dst_port",
    "byte_count",
)


def with_features(flows: DataFrame) -> DataFrame:
    """Add the route feature and pairwise crosses of route, service and log-scale size bucket."""
    route = F.concat_ws("|", "direction", "src_tag", "dst_tag")
    service = F.concat_ws("|", "protocol", service_name(F.col("dst_port")))
    size_bucket = F.floor(F.log10(F.greatest("byte_count", F.lit(1))))
    crosses = ([route], [route, service], [route, size_bucket], [service, size_bucket])
    return flows.withColumns(
        {
            feature: F.concat_ws("|", *values)
            for feature, values in zip(FEATURE_COLUMNS, crosses, strict=True)
        }
    )


def count_reviews(flows: DataFrame) -> DataFrame:
    """Count `reviews` by feature combination and `label` (1 for hostile, 0 for benign)."""
    reviewed = deduplicate_flows(
        flows.where(_IS_REVIEWED), "review_label", *_FEATURE_INPUT_COLUMNS
    )
    label = (F.col("review_label") == "hostile").cast("double").alias("label")
    return (
        with_features(reviewed)
        .groupBy(*FEATURE_COLUMNS, label)
        .agg(F.count("*").alias("reviews"))
    )


def train_threat_model(flows: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to the reviewed flows, or return None if a class is missing."""
    train_data = materialize(count_reviews(flows), "reviews")
    if train_data.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS), outputCol="features", numFeatures=2**13
    )
    classifier = LogisticRegression(
        weightCol="reviews", regParam=0.001, standardization=False, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, classifier]).fit(train_data)


def score_flows(flows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Score deduplicated flows with their probability of being hostile, or 0 without a model."""
    deduplicated = deduplicate_flows(flows, "review_label", *_FEATURE_INPUT_COLUMNS)
    if model is None:
        scored = deduplicated.withColumn("score", F.lit(0.0))
    else:
        predictions = model.transform(with_features(deduplicated))
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    flagged = (F.col("score") >= FLAG_THRESHOLD).alias("flagged")
    return scored.select("flow_id", "review_label", "score", flagged)


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with precision, recall and ROC AUC, computed over the reviewed flows."""
    reviewed = scored.where(_IS_REVIEWED).withColumn(
        "hostile", F.expr("review_label = 'hostile'")
    )
    score_counts = materialize(
        reviewed.groupBy("score", "flagged", "hostile").count(), "tallies"
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    has_both_labels = score_counts.select("hostile").distinct().count() == 2
    labelled = score_counts.withColumn("label", F.col("hostile").cast("double"))
    auc = evaluator.evaluate(labelled) if has_both_labels else None

    def count_where(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("count"))), F.lit(0))

    return score_counts.agg(
        count_where("true").alias("reviewed_count"),
        count_where("hostile").alias("hostile_count"),
        F.try_divide(count_where("flagged AND hostile"), count_where("flagged")).alias(
            "precision"
        ),
        F.try_divide(count_where("flagged AND hostile"), count_where("hostile")).alias(
            "recall"
        ),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )


def write_threat_scores(
    spark: SparkSession, input_dir: str, output_dir: str, score_from: datetime
) -> DataFrame:
    """Train on flows before `score_from` and return scores for flows from that time onwards.

    Writes `model`, `scores` and `quality` to a new output directory. The model is reloaded before
    scoring, so the scores are reproducible from the saved model.
    """
    flows = read_table(spark, input_dir, "flows")
    model = train_threat_model(flows.where(F.col("ts") < score_from))
    if model is not None:
        model.save(f"{output_dir}/model")
        model = PipelineModel.load(f"{output_dir}/model")
    scores = score_flows(flows.where(F.col("ts") >= score_from), model)
    scores = write_table(scores, f"{output_dir}/scores")
    write_table(evaluate_scores(scores), f"{output_dir}/quality")
    return scores
