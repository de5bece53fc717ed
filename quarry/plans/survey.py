"""Jobs over the personality survey: preparation, splits, an elastic-net fit and its error."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.sources.files import read_table
from quarry.sources.storage import scratch_path

FEATURES = ["gender", "age_new", "NBFI", "EBFI", "OBFI", "ABFI", "CBFI"]
SCALES = ["NBFI", "EBFI", "OBFI", "ABFI", "CBFI"]
LABEL = "nar_sum"
SEED = 200
WEIGHTS = (0.7, 0.3)
# Age buckets the survey pipeline computes; they are not a model feature.
AGE_CUTS = [20, 30, 40, 50, 60]


def survey_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult respondents with the seven predictors and ``nar_sum = admiration + rivalry``."""
    survey = read_table(spark, data_dir, "survey_responses")
    adults = survey.where(F.col("age_new") >= 21).withColumn(LABEL, (F.col("admiration") + F.col("rivalry")).cast("double"))
    return adults.where(F.col(LABEL).isNotNull()).select(
        "response_id", "gender", F.col("age_new").cast("int").alias("age_new"),
        "NBFI", "EBFI", "OBFI", "ABFI", "CBFI", LABEL,
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with ``split`` decided by a hash of seed and response id."""
    return ml.assign_split(survey_prepared(spark, data_dir), WEIGHTS, SEED, key="response_id")


def survey_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 split by response id: ``(response_id, split)``."""
    return keyed_split(spark, data_dir).select("response_id", "split")


def survey_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 70/30 split: ``(response_id, split)``, one pass over the rows."""
    return ml.assign_split(survey_prepared(spark, data_dir), WEIGHTS, SEED).select("response_id", "split")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_split(spark, data_dir).where(F.col("split") == "train").drop("split")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_split(spark, data_dir).where(F.col("split") == "test").drop("split")


def fit_survey_model(spark: SparkSession, data_dir: str, max_iter: int = 10) -> PipelineModel:
    """Elastic-net regression of nar_sum on the seven predictors over the train rows."""
    return ml.fit_regressor(
        train_rows(spark, data_dir), LABEL, FEATURES, buckets={"age_new": AGE_CUTS}, max_iter=max_iter,
        reg=0.3, l1_ratio=0.8,
    )


def save_survey_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Fit and persist the model for the scoring stream; returns its path."""
    target = path or scratch_path(spark, "survey_model")
    fit_survey_model(spark, data_dir).write().save(target)
    return target


def survey_regression_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Coefficients and intercept ``(term, value)``; the model is kept at ``model_path``."""
    target = save_survey_model(spark, data_dir, model_path)
    return ml.model_coefficients(spark, PipelineModel.load(target), FEATURES)


def survey_test_predictions(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    model = model or fit_survey_model(spark, data_dir)
    return ml.score(model, test_rows(spark, data_dir), ["response_id", LABEL])


def survey_test_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the regression on the test rows, one row."""
    return ml.rmse(survey_test_predictions(spark, data_dir), LABEL)


def survey_scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cronbach's alpha of each personality scale: how consistently its three items measure one trait.

    One pass over all respondents; one with a missing item is left out of that scale only.
    """
    rows = []
    for scale in SCALES:
        items = [F.col(f"{scale}{k}").cast("double") for k in (1, 2, 3)]
        complete = F.lit(True)
        for item in items:
            complete &= item.isNotNull() & ~F.isnan(item)
        spread = lambda value: F.var_samp(F.when(complete, value))
        total = spread(items[0] + items[1] + items[2])
        alpha = F.when(total != 0, 1.5 * (1 - (spread(items[0]) + spread(items[1]) + spread(items[2])) / total))
        rows.append(F.struct(F.lit(scale).alias("scale"), F.count(F.when(complete, 1)).alias("n"), alpha.alias("alpha")))
    return read_table(spark, data_dir, "survey_responses").agg(F.array(*rows).alias("scales")).select(F.inline("scales"))


# ---------------------------------------------------------------- SQL stating each result (run by DuckDB in tests)

SURVEY_PREPARED_SQL = """
SELECT response_id, gender, CAST(age_new AS INTEGER) AS age_new, NBFI, EBFI, OBFI, ABFI, CBFI,
       CAST(admiration + rivalry AS DOUBLE) AS nar_sum
FROM survey_responses WHERE age_new >= 21 AND admiration + rivalry IS NOT NULL
"""

SURVEY_KEYED_SPLIT_SQL = f"""
SELECT response_id,
       CASE WHEN ('0x' || substr(md5('200:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM ({SURVEY_PREPARED_SQL})
"""

SURVEY_SCALE_RELIABILITY_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS scale, count(*) AS n,
       CASE WHEN var_samp({s}1 + {s}2 + {s}3) > 0
            THEN 1.5 * (1 - (var_samp({s}1) + var_samp({s}2) + var_samp({s}3)) / var_samp({s}1 + {s}2 + {s}3)) END AS alpha
FROM survey_responses WHERE {s}1 + {s}2 + {s}3 IS NOT NULL AND NOT isnan(CAST({s}1 + {s}2 + {s}3 AS DOUBLE))
""" for s in SCALES)
