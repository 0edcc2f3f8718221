"""Retention model: split, feature vector, scaling, linear SVM, scoring and hold-out metrics.

Training uses Spark MLlib (``VectorAssembler`` → ``StandardScaler`` → ``LinearSVC``), whose
solver runs distributed: each pass broadcasts the weights and tree-aggregates gradients. The
split is a hash of the key, so a subscriber's split never depends on partitioning. Curve areas
use ``BinaryClassificationEvaluator`` without binning; it sorts scores with a distributed
range sort, so no step gathers rows on one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.rules import ModelRules

RULES = ModelRules()


class DegenerateTrainingSet(ValueError):
    """The training split is empty or holds only one class."""


def split_of(phone_no: Column, rules: ModelRules = RULES) -> Column:
    """``train`` or ``test``: first 8 hex digits of md5('<seed>:<phone_no>') modulo 100."""
    digest = F.md5(F.concat(F.lit(f"{rules.seed}:"), phone_no))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < rules.train_percent, F.lit("train")).otherwise(F.lit("test"))


def split_train_test(labelled: DataFrame, rules: ModelRules = RULES) -> DataFrame:
    return labelled.withColumn("split", split_of(F.col("phone_no"), rules))


def complete_features(df: DataFrame, rules: ModelRules = RULES) -> DataFrame:
    """Rows whose features are all non-NULL and not NaN, as the assembler's ``skip`` keeps."""
    ok = F.lit(True)
    for c in rules.feature_columns:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(ok)


def assemble_features(split: DataFrame, rules: ModelRules = RULES) -> DataFrame:
    """Ordered feature list [avg_spend, tenure, avg_daily_hours] of each complete row."""
    return complete_features(split, rules).select(
        "phone_no", "split", "label",
        F.array(*[F.col(c).cast("double") for c in rules.feature_columns]).alias("features"))


def _assembler(rules: ModelRules) -> VectorAssembler:
    return VectorAssembler(inputCols=list(rules.feature_columns), outputCol="features_raw",
                           handleInvalid="skip")


def _scaler() -> StandardScaler:
    return StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True)


def _svm(rules: ModelRules) -> LinearSVC:
    return LinearSVC(labelCol="label", featuresCol="features", maxIter=rules.max_iter,
                     regParam=rules.reg_param, tol=rules.tol)


def _fit_svm(train: DataFrame, rules: ModelRules) -> LinearSVCModel:
    """Fit the SVM and return its best step.

    The solver returns its last step, which may be far worse than an earlier one. It takes the
    same steps again when refitted, so stopping at the best one gives that solution.

    Where no weights beat the intercept alone, the best weights are 0 and all rows tie. The solver
    ends near 0 then, and such weights would rank rows by noise, so the features are left out.
    """
    svm = _svm(rules)
    model = svm.fit(train)
    for _ in range(3):
        values = list(model.summary().objectiveHistory)
        best = min(range(len(values)), key=values.__getitem__)
        if values[-1] <= values[best] * (1 + 1e-6):
            break
        model = svm.copy({svm.maxIter: best}).fit(train)
    positive, rows = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    # The best intercept alone is 1 towards the larger class: each row of the other one costs 2.
    intercept_only = 2.0 * min(positive, rows - positive) / rows
    if min(values) < intercept_only * (1 - rules.tol):
        return model
    constant = F.array(*[F.lit(0.0)] * model.numFeatures)
    return svm.fit(train.select("label", array_to_vector(constant).alias("features")))


def check_classes(train: DataFrame) -> None:
    """Raise ``DegenerateTrainingSet`` unless the training rows hold both classes."""
    row = train.agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                    F.count_if(F.col("label") == 0.0).alias("neg")).first()
    pos, neg = (row["pos"] or 0), (row["neg"] or 0)
    if pos == 0 or neg == 0:
        raise DegenerateTrainingSet(
            f"training split needs both classes, found {pos} rows of class 1 and {neg} of class 0")


def standardize_features(split: DataFrame, rules: ModelRules = RULES) -> DataFrame:
    """Z-scores of both splits with training statistics (sample sd; sd 0 gives 0)."""
    vec = _assembler(rules).transform(split)
    scaler = _scaler().fit(vec.where(F.col("split") == "train"))
    return scaler.transform(vec).select("phone_no", "split", "label",
                                        vector_to_array("features").alias("z"))


def train_svm(z_rows: DataFrame, rules: ModelRules = RULES) -> LinearSVCModel:
    """Fit the linear SVM on the training rows of ``standardize_features`` output."""
    train = z_rows.where(F.col("split") == "train")
    check_classes(train)
    return _fit_svm(train.select("label", array_to_vector("z").alias("features")), rules)


def svm_weights(spark: SparkSession, model: LinearSVCModel, rules: ModelRules = RULES) -> DataFrame:
    terms = list(rules.feature_columns) + ["intercept"]
    values = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    return spark.createDataFrame(list(zip(terms, values)), "term string, weight double")


def fit_retention_model(split: DataFrame, rules: ModelRules = RULES) -> PipelineModel:
    """Fit assembler, scaler and SVM in order on the training rows only."""
    train = split.where(F.col("split") == "train")
    check_classes(train)
    prepared = Pipeline(stages=[_assembler(rules), _scaler()]).fit(train)
    return PipelineModel([*prepared.stages, _fit_svm(prepared.transform(train), rules)])


def model_parameters(spark: SparkSession, model: PipelineModel, rules: ModelRules = RULES) -> DataFrame:
    """Every fitted parameter as (stage, term, value) rows."""
    scaler: StandardScalerModel = model.stages[1]
    svm: LinearSVCModel = model.stages[2]
    names = list(rules.feature_columns)
    rows = ([("scale_mean", n, float(v)) for n, v in zip(names, scaler.mean.toArray())]
            + [("scale_sd", n, float(v)) for n, v in zip(names, scaler.std.toArray())]
            + [("svm", n, float(v)) for n, v in zip(names, svm.coefficients.toArray())]
            + [("svm", "intercept", float(svm.intercept))])
    return spark.createDataFrame(rows, "stage string, term string, value double")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``margin`` (w·z + b) and ``prediction`` (1.0 if margin > 0) from a fitted model."""
    out = model.transform(df)
    return out.withColumn("margin", vector_to_array("rawPrediction")[1]).drop(
        "features_raw", "features", "rawPrediction")


def score_subscribers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Prediction of every subscriber with a non-NULL key, labelled or not; no refit."""
    return score(model, features.where(F.col("phone_no").isNotNull())).select(
        "phone_no", F.col("prediction").alias("label"))


def fixed_margin(rules: ModelRules = RULES) -> Column:
    """Margin of the fixed benchmark scorer on unscaled features, in double arithmetic."""
    m = None
    for w, c in zip(rules.fixed_weights, rules.feature_columns):
        term = F.lit(w) * F.col(c)
        m = term if m is None else m + term
    return m + F.lit(rules.fixed_intercept)


def predict_fixed(df: DataFrame, rules: ModelRules = RULES) -> DataFrame:
    """Add ``margin`` and ``prediction`` of the fixed scorer (a zero margin predicts 0.0)."""
    return (df.withColumn("margin", fixed_margin(rules))
            .withColumn("prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0))))


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label; NULL for no rows. One pass."""
    return scored.agg(F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"),
                                   F.count(F.lit(1)).cast("double")).alias("accuracy"))


def _area(scored: DataFrame, metric: str) -> float:
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="margin",
                                       metricName=metric, numBins=0)
    margin = F.col("margin").cast("double")
    # The curve groups equal scores by their boxed value, which tells -0.0 from 0.0; make
    # them one score so that they tie as they compare.
    margin = F.when(margin == 0.0, F.lit(0.0)).otherwise(margin).alias("margin")
    return float(ev.evaluate(scored.select(margin, F.col("label").cast("double"))))


def area_under_roc(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Exact trapezoid area under the ROC curve of ``margin`` against ``label``."""
    return spark.createDataFrame([(_area(scored, "areaUnderROC"),)], "auroc double")


def area_under_pr(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve, from (0, first precision)."""
    return spark.createDataFrame([(_area(scored, "areaUnderPR"),)], "auprc double")


@dataclass(frozen=True)
class HoldoutReport:
    accuracy: float | None
    auroc: float
    auprc: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.accuracy, self.auroc, self.auprc)],
                                     "accuracy double, auroc double, auprc double")


def holdout_report(scored_test: DataFrame) -> HoldoutReport:
    """All three measures; the scored rows are kept until the last one is taken."""
    kept = scored_test.select("label", "margin", "prediction").persist()
    try:
        return HoldoutReport(accuracy(kept).first()["accuracy"], _area(kept, "areaUnderROC"),
                             _area(kept, "areaUnderPR"))
    finally:
        kept.unpersist()
