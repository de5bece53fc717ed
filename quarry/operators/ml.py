"""Feature preparation, model fitting, scoring and metrics with ``pyspark.ml``.

Fitting aggregates statistics on the executors (one pass per optimiser iteration, or
one pass in total for the normal-equation solver) and solves on the driver; only model
parameters and metrics come back.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INF = float("inf")


def bucket_splits(cuts: Sequence[float]) -> list[float]:
    """Cuts with infinite outer bounds, for zero-based half-open buckets [lo, hi)."""
    return [-INF, *[float(c) for c in cuts], INF]


def bucketize(df: DataFrame, col: str, cuts: Sequence[float], out: str | None = None) -> DataFrame:
    """Zero-based bucket index of ``col`` among ``cuts``; NULL stays NULL."""
    out = out or f"{col}_bucket"
    model = Bucketizer(splits=bucket_splits(cuts), inputCol=col, outputCol=out, handleInvalid="keep")
    return model.transform(df).withColumn(out, F.col(out).cast("int"))


def category_indexer(col: str, out: str | None = None, handle_invalid: str = "error") -> StringIndexer:
    """Index by frequency: the most frequent value is 0, ties go alphabetically."""
    return StringIndexer(
        inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def index_categories(spark: SparkSession, df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Fit the frequency index of ``col`` on ``df``; returns ``(value, index)`` per category."""
    out = out or f"{col}_index"
    model = category_indexer(col, out).fit(df.where(F.col(col).isNotNull()))
    labels = model.labelsArray[0]
    return spark.createDataFrame([(v, i) for i, v in enumerate(labels)], f"`{col}` string, `{out}` int")


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features", handle_invalid: str = "error"):
    """Pack numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid).transform(df)


def split_hash(key: str, seed: int) -> F.Column:
    """A value in [0, 1) from the first 8 hex digits of md5('<seed>:<key>'), for keyed splits."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def assign_split(
    df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 200, key: str | None = None,
    labels: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Add ``split``: with ``key``, a threshold on :func:`split_hash` (independent of
    partitioning); otherwise a seeded uniform draw per row, in one pass over the data."""
    total = float(sum(weights))
    draw = split_hash(key, seed) if key else F.rand(seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(labels[len(weights) - 1])
    for bound, label in reversed(list(zip(bounds, labels))):
        expr = F.when(draw < F.lit(bound), F.lit(label)).otherwise(expr)
    return df.withColumn("split", expr)


def train_test_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 200, key: str | None = None):
    """``(train, test)`` as two disjoint DataFrames; ``randomSplit`` when no key is given."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    labelled = assign_split(df, weights, seed, key)
    return (
        labelled.where(F.col("split") == "train").drop("split"),
        labelled.where(F.col("split") == "test").drop("split"),
    )


def fit_classifier(
    train: DataFrame,
    label: str,
    categorical: Sequence[str] = (),
    numeric: Sequence[str] = (),
    buckets: dict[str, Sequence[float]] | None = None,
    max_iter: int = 10,
    reg: float = 0.01,
) -> PipelineModel:
    """Pipeline: optional buckets, frequency indexes of ``categorical``, assembly of the
    indexes then ``numeric`` in order, and L2 logistic regression on standardised features.

    Derived bucket columns are computed but enter the model only when listed in
    ``numeric``.  Rows with a category unseen in training are skipped when scoring.
    """
    stages = []
    for col, cuts in (buckets or {}).items():
        stages.append(Bucketizer(splits=bucket_splits(cuts), inputCol=col, outputCol=f"{col}_bucket", handleInvalid="keep"))
    for col in categorical:
        stages.append(category_indexer(col, f"{col}_index", handle_invalid="skip"))
    inputs = [f"{c}_index" for c in categorical] + list(numeric)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    )
    return Pipeline(stages=stages).fit(train)


def fit_regressor(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    categorical: Sequence[str] = (),
    buckets: dict[str, Sequence[float]] | None = None,
    max_iter: int = 10,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
) -> PipelineModel:
    """Pipeline: optional buckets and indexes, assembly of ``features``, elastic-net linear
    regression with standardisation.

    The normal-equation solver reads the data once to build the feature Gram matrix;
    the elastic-net optimisation then iterates on the driver over that small matrix,
    so ``max_iter`` costs no extra passes over the data.

    Rows that lack a feature or the label are left out of the fit.  When scored, a row that
    lacks a feature stays and has no prediction.
    """
    stages = []
    for col, cuts in (buckets or {}).items():
        stages.append(Bucketizer(splits=bucket_splits(cuts), inputCol=col, outputCol=f"{col}_bucket", handleInvalid="keep"))
    for col in categorical:
        stages.append(category_indexer(col, f"{col}_index"))
    stages.append(VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"))
    stages.append(
        LinearRegression(
            featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
            elasticNetParam=l1_ratio, solver="normal", tol=1e-12,
        )
    )
    known = {*features, *categorical, *(buckets or {}), label} & {*train.columns}
    return Pipeline(stages=stages).fit(train.dropna(subset=sorted(known)))


def model_coefficients(spark: SparkSession, model: PipelineModel, names: Sequence[str]) -> DataFrame:
    """``(term, value)``: the fitted weight of each feature, then the intercept."""
    last = model.stages[-1]
    rows = [(n, float(w)) for n, w in zip(names, last.coefficients.toArray())]
    rows.append(("intercept", float(last.intercept)))
    return spark.createDataFrame(rows, "term string, value double")


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str], positive_probability: bool = False) -> DataFrame:
    """Apply the fitted pipeline; keep ``keep`` plus ``prediction`` (and the class-1
    ``probability`` as a double for classifiers)."""
    scored = model.transform(df)
    scored = scored.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
    cols = list(keep)
    if positive_probability:
        scored = scored.withColumn("probability", vector_to_array("probability").getItem(1))
        cols.append("probability")
    return scored.select(*cols, "prediction")


def roc_auc(scored: DataFrame, label: str, score_col: str) -> float:
    """Exact area under the ROC curve; tied scores count half (no binning)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label).cast("double"))))


def fold_of(key: str, folds: int) -> F.Column:
    """A row's fold from the first 8 hex digits of the MD5 of its key, whatever the partitioning."""
    return (F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("long") % folds).cast("int")


def cross_validated_auc(
    rows: DataFrame, label: str, fold: str, candidates: dict[str, dict], parallelism: int = 4, **fit
) -> dict[str, float | None]:
    """Mean ROC AUC over the folds of each candidate classifier, fitted on all other folds.

    ``candidates`` maps a name to what :func:`fit_classifier` takes besides ``fit``.  A fold is
    left out where it, or the rest, holds one class only; without any fold the mean is None.
    Fits are independent jobs, ``parallelism`` of them at a time.
    """
    counts = {r[fold]: (r["n"], r["ones"]) for r in rows.groupBy(fold).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("ones")).collect()}
    n, ones = (sum(c) for c in zip(*counts.values())) if counts else (0, 0)
    usable = [f for f, (k, k_ones) in sorted(counts.items()) if 0 < k_ones < k and 0 < ones - k_ones < n - k]

    def auc(task: tuple[str, int]) -> float:
        name, held_out = task
        model = fit_classifier(rows.where(F.col(fold) != held_out), label, **candidates[name], **fit)
        return roc_auc(score(model, rows.where(F.col(fold) == held_out), [label], positive_probability=True), label, "probability")

    tasks = [(name, f) for name in candidates for f in usable]
    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(rows.sparkSession)(auc), tasks)
    by_name = {name: [a for (other, _), a in zip(tasks, found) if other == name] for name in candidates}
    return {name: sum(aucs) / len(aucs) if aucs else None for name, aucs in by_name.items()}


def mean_shifts(rows: DataFrame, base: F.Column, features: Sequence[str]) -> DataFrame:
    """How far each feature's mean lies from its mean in the ``base`` rows, in their standard deviations.

    ``(feature, base_n, base_missing, base_mean, other_n, other_missing, other_mean, shift)``, one
    row per feature from a single pass over the data.  ``shift`` is NULL where a mean is
    missing or the base values don't vary.
    """
    parts = []
    for name in features:
        value = F.col(name).cast("double")
        of = lambda part: F.when(part, value)
        parts.append(F.struct(
            F.lit(name).alias("feature"),
            F.count(of(base)).alias("base_n"), F.count_if(base & value.isNull()).alias("base_missing"), F.avg(of(base)).alias("base_mean"),
            F.count(of(~base)).alias("other_n"), F.count_if(~base & value.isNull()).alias("other_missing"), F.avg(of(~base)).alias("other_mean"),
            F.stddev_samp(of(base)).alias("spread")))
    spread = F.when(F.col("spread") > 0, F.col("spread"))
    return rows.agg(F.array(*parts).alias("all")).select(F.inline("all")).withColumn(
        "shift", (F.col("other_mean") - F.col("base_mean")) / spread).drop("spread")


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row ``rmse``: sqrt(mean((label - prediction)^2))."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))
