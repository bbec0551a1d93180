"""Learned checks on the hand-written rules, with Spark ML.

Features come from the accepted dimension: trait and group indicators and
the parsed measurements (median-imputed, with missing flags). Breeds whose
id ends in 0 or 5 are held out of training so the models can be evaluated on
them. Training and scoring run as distributed Spark ML jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, functions as F

from medallion.operators.ranking import rank_within_groups
from medallion.plans import breeds
from medallion.plans.layers import BreedLayers
from medallion.plans.reports import latest_verdicts
from medallion.session import written

HASHED_FEATURES = 1024


def held_out(breed_id: Column | str = "breed_id") -> Column:
    """Breeds kept out of training: ids ending in 0 or 5."""
    c = F.col(breed_id) if isinstance(breed_id, str) else breed_id
    return F.coalesce(c.rlike("[05]$"), F.lit(False))


def _with_feature_columns(gold: DataFrame, numeric: Sequence[str]) -> DataFrame:
    extra = [F.coalesce(F.col("temperament_list"), F.array().cast("array<string>")).alias("_traits"),
             F.coalesce(breeds.breed_groups("breed_group"), F.array().cast("array<string>")).alias("_groups")]
    for c in numeric:
        extra.append(F.col(c).cast("double").alias(f"_x_{c}"))
        extra.append(F.col(c).isNull().cast("double").alias(f"_missing_{c}"))
    return gold.select("*", *extra)


def feature_stages(numeric: Sequence[str]) -> list:
    """Trait and group indicators plus imputed, scaled measurements.

    Indicators are hashed, so rare traits count too and no vocabulary is gathered.
    """
    raw = [f"_x_{c}" for c in numeric]
    imputed = [f"_i_{c}" for c in numeric]
    return [
        HashingTF(inputCol="_traits", outputCol="_trait_vec", binary=True, numFeatures=HASHED_FEATURES),
        HashingTF(inputCol="_groups", outputCol="_group_vec", binary=True, numFeatures=HASHED_FEATURES),
        Imputer(inputCols=raw, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + [f"_missing_{c}" for c in numeric], outputCol="_num_vec",
                        handleInvalid="keep"),
        StandardScaler(inputCol="_num_vec", outputCol="_num_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_trait_vec", "_group_vec", "_num_scaled"], outputCol="features"),
    ]


FLAG_VERDICTS = {"good_for_families": "family_ok", "good_for_apartments": "apartment_ok"}


def even_folds(labels: DataFrame, folds: int) -> DataFrame:
    """Deal (breed_id, label) to folds so that each has its part of both classes."""
    order = labels.select("breed_id", "label", F.col("label").cast("string").alias("_class"), F.xxhash64("breed_id").alias("_order"))
    return rank_within_groups(order, "_class", ["_order", "breed_id"]) \
        .select("breed_id", "label", (F.col("_rank") % folds).cast("int").alias("_fold"))


def flag_model(layers: BreedLayers, reviews: DataFrame, flag: str, prob_col: str, pred_col: str,
               penalties: Sequence[float] = (0.002, 0.007, 0.02, 0.07, 0.2), folds: int = 5) -> DataFrame:
    """Learn a suitability flag from reviewer verdicts and score every accepted breed.

    Labels are each breed's latest non-null verdict. The features are a breed's
    traits, groups and measurements; neither the rule flags nor the rules' own
    trait lists are among them. The penalty is chosen by cross-validation on the
    training rows, with no more folds than the rarer verdict has rows; with one such
    row the middle penalty is taken. If all verdicts agree, their share is every
    breed's probability, and without any verdict it is 0.5.
    Returns (breed_id, probability, prediction).
    """
    def result(scored: DataFrame, p: Column) -> DataFrame:
        return scored.select("breed_id", p.alias(prob_col), (p >= 0.5).alias(pred_col))

    numeric = [f"log_{c}" for c in breeds.MEASURE_COLUMNS]
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in breeds.MEASURE_COLUMNS]
    gold = _with_feature_columns(layers.gold.select("*", *logs), numeric)
    labels = written(latest_verdicts(reviews).select("breed_id", F.col(FLAG_VERDICTS[flag]).cast("double").alias("label"))
                     .where(F.col("label").isNotNull() & ~held_out("breed_id")).join(layers.gold.select("breed_id"), "breed_id"), "verdicts")
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return result(gold, F.lit(next(iter(sizes), 0.5)))
    folds = min(folds, *sizes.values())
    train = gold.join(even_folds(labels, folds), "breed_id")
    features = Pipeline(stages=feature_stages(numeric)).fit(train)
    # Indicators are penalised as they are: scaling would favour traits that next to no breed has.
    learner = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, standardization=False,
                                 regParam=sorted(penalties)[len(penalties) // 2])
    rows = written(features.transform(train).select("features", "label", "_fold"), "training-rows")
    if folds > 1:
        grid = ParamGridBuilder().addGrid(learner.regParam, list(penalties)).build()
        learner = CrossValidator(estimator=learner, evaluator=BinaryClassificationEvaluator(), numFolds=folds, foldCol="_fold",
                                 parallelism=4, estimatorParamMaps=grid)
    return result(learner.fit(rows).transform(features.transform(gold)), vector_to_array("probability")[1])


WEIGHT_FEATURES = ["height_metric_min_cm", "height_metric_max_cm", "life_span_min_years",
                   "life_span_max_years", "life_span_avg_years"]


def weight_imputation_model(layers: BreedLayers, reg_param: float = 0.05) -> DataFrame:
    """Predict maximum weight for accepted breeds whose weight text has no number.

    A linear model of log weight on log height and the other permitted
    columns, so predictions are positive and the error is relative.
    """
    logs = layers.gold.select("*", F.log(F.col("height_metric_max_cm")).alias("log_height_max"),
                              F.log(F.col("height_metric_min_cm")).alias("log_height_min"))
    numeric = WEIGHT_FEATURES + ["log_height_max", "log_height_min"]
    gold = _with_feature_columns(logs, numeric)
    train = gold.where(F.col("weight_metric_max_kg").isNotNull() & (F.col("weight_metric_max_kg") > 0)
                       & F.col("height_metric_max_cm").isNotNull() & (F.col("height_metric_max_cm") > 0)
                       & ~held_out("breed_id")) \
        .select("*", F.log("weight_metric_max_kg").alias("label"))
    model = Pipeline(stages=feature_stages(numeric) + [
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="l-bfgs")]).fit(train)
    return model, gold


def predict_weight(model, gold: DataFrame) -> DataFrame:
    scored = model.transform(gold)
    w = F.exp(F.col("prediction"))
    return scored.select("breed_id", w.alias("predicted_weight_max_kg"),
                         breeds.weight_class(w).alias("predicted_weight_class"), "weight_metric_max_kg",
                         "height_metric_max_cm")


def impute_missing_weights(layers: BreedLayers) -> DataFrame:
    """Rows for gold breeds with no parsed weight but a parsed height."""
    model, gold = weight_imputation_model(layers)
    scored = predict_weight(model, gold.where(F.col("weight_metric_max_kg").isNull()
                                              & F.col("height_metric_max_cm").isNotNull()))
    return scored.select("breed_id", "predicted_weight_max_kg", "predicted_weight_class")


def trait_profile_clusters(layers: BreedLayers, k: int = 8, seed: int = 11) -> DataFrame:
    """K-means segments of accepted breeds by traits and size."""
    numeric = ["weight_metric_max_kg", "height_metric_max_cm", "life_span_avg_years"]
    gold = _with_feature_columns(layers.gold, numeric)
    model = Pipeline(stages=feature_stages(numeric) + [
        KMeans(featuresCol="features", k=k, seed=seed, predictionCol="_cluster")]).fit(gold)
    scored = model.transform(gold)
    sizes = scored.groupBy("_cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return scored.join(sizes, "_cluster").select(
        "breed_id", "breed_name", F.col("_cluster").cast("bigint").alias("cluster"),
        F.col("cluster_size").cast("bigint"), breeds.weight_class("weight_metric_max_kg").alias("weight_class"))
