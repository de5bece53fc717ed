"""Jobs over heart-disease records: age buckets, a category index and a logistic classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.sources.files import csv_round_trip, read_table
from quarry.sources.storage import cut_lineage, scratch_path

AGE_CUTS = [40, 50, 60, 70]
LABEL = "pred"
CATEGORICAL = ["sex"]
NUMERIC = ["age", "chol"]
# What the compared models have besides, in order of preference.
ADDED = {"none": [], "resting_bp": ["resting_bp"], "max_hr": ["max_hr"], "both": ["resting_bp", "max_hr"]}
FOLDS = 5
CHECKED = ["age", "chol", "resting_bp", "max_hr"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_records")


def _model_rows(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    rows = _records(spark, data_dir).where(F.col("cohort") == cohort)
    rows = rows.where(F.col("age").isNotNull() & F.col("sex").isNotNull() & F.col("chol").isNotNull())
    return rows.withColumn("label", F.col(LABEL).cast("double"))


def heart_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's age bucket among [-inf, 40), [40, 50), ..., [70, inf)."""
    records = _records(spark, data_dir).select("record_id", "age")
    return ml.bucketize(records, "age", AGE_CUTS, "age_bucket")


def heart_sex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of the sex values of the training cohort."""
    train = _records(spark, data_dir).where(F.col("cohort") == "train")
    return ml.index_categories(spark, train, "sex", "sex_index")


def fit_heart_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Logistic regression of pred on (sex index, age, chol), fitted on the training cohort."""
    return ml.fit_classifier(
        _model_rows(spark, data_dir, "train"), "label", CATEGORICAL, NUMERIC,
        buckets={"age": AGE_CUTS}, max_iter=10, reg=0.01,
    )


def _scored(spark: SparkSession, data_dir: str, cohort: str, model: PipelineModel | None = None) -> DataFrame:
    model = model or fit_heart_model(spark, data_dir)
    return ml.score(model, _model_rows(spark, data_dir, cohort), ["record_id", LABEL, "label"], positive_probability=True)


def heart_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-cohort rows with the class-1 probability and the 0/1 prediction."""
    scored = _scored(spark, data_dir, "test")
    return scored.select(
        "record_id", LABEL, "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )


def _auc_row(spark: SparkSession, scored: DataFrame) -> DataFrame:
    return spark.createDataFrame([(ml.roc_auc(scored, "label", "probability"),)], "auc double")


def heart_training_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the classifier on its own training rows."""
    return _auc_row(spark, _scored(spark, data_dir, "train"))


def heart_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the classifier on the held-out test cohort."""
    return _auc_row(spark, _scored(spark, data_dir, "test"))


def heart_model_selection(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Mean AUC over five folds of the classifier with and without blood pressure and heart rate.

    The model with the greatest mean is fitted on all these rows and written to ``path`` (a new
    folder; by default in the shared one), from where ``PipelineModel.load`` reads it.
    """
    complete = _model_rows(spark, data_dir, "train").dropna(subset=ADDED["both"])
    rows = cut_lineage(complete.select("label", *CATEGORICAL, *NUMERIC, *ADDED["both"], ml.fold_of("record_id", FOLDS).alias("fold")))
    candidates = {name: {"categorical": CATEGORICAL, "numeric": NUMERIC + added} for name, added in ADDED.items()}
    until_converged = {"max_iter": 500, "reg": 0.01}
    means = ml.cross_validated_auc(rows, "label", "fold", candidates, **until_converged)
    best = max((name for name in means if means[name] is not None), key=means.get, default=None)
    if best:
        ml.fit_classifier(rows, "label", **candidates[best], **until_converged).write().save(path or scratch_path(spark, "heart_model"))
    return spark.createDataFrame([(name, mean, name == best) for name, mean in means.items()], "added string, mean_auc double, chosen boolean")


def heart_cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the test patients' numbers lie from the training patients', feature by feature.

    Each cohort comes as a CSV file, with types found from its data.
    """
    def delivered(cohort: str) -> DataFrame:
        rows = _records(spark, data_dir).where(F.col("cohort") == cohort)
        found = csv_round_trip(rows, scratch_path(spark, f"heart_{cohort}"), infer_types=True)
        return found.select(F.lit(cohort == "train").alias("train"), *(F.col(c).cast("double") for c in CHECKED))

    shifts = ml.mean_shifts(delivered("train").union(delivered("test")), F.col("train"), CHECKED)
    return shifts.withColumnsRenamed({f"{a}_{c}": f"{b}_{c}" for a, b in (("base", "train"), ("other", "test")) for c in ("n", "missing", "mean")})


# ---------------------------------------------------------------- SQL stating each result (run by DuckDB in tests)

HEART_AGE_BUCKETS_SQL = """
SELECT record_id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age < 40 THEN 0 WHEN age < 50 THEN 1 WHEN age < 60 THEN 2
            WHEN age < 70 THEN 3 ELSE 4 END::INTEGER AS age_bucket
FROM heart_records
"""

HEART_SEX_INDEX_SQL = """
SELECT sex, (row_number() OVER (ORDER BY count(*) DESC, sex) - 1)::INTEGER AS sex_index
FROM heart_records WHERE cohort = 'train' AND sex IS NOT NULL GROUP BY sex
"""

HEART_COHORT_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS feature, count({name}) FILTER (cohort = 'train') AS train_n,
       count(*) FILTER (cohort = 'train' AND {name} IS NULL) AS train_missing, avg({name}) FILTER (cohort = 'train') AS train_mean,
       count({name}) FILTER (cohort = 'test') AS test_n, count(*) FILTER (cohort = 'test' AND {name} IS NULL) AS test_missing,
       avg({name}) FILTER (cohort = 'test') AS test_mean,
       (avg({name}) FILTER (cohort = 'test') - avg({name}) FILTER (cohort = 'train'))
       / nullif(stddev_samp({name}) FILTER (cohort = 'train'), 0) AS shift
FROM heart_records""" for name in CHECKED)
