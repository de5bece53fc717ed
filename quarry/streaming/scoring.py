"""Scoring a stream with a batch-trained model: the survey regression over replayed shards."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import ml
from quarry.plans import survey
from quarry.sources.files import write_csv_shards
from quarry.sources.storage import path_exists, scratch_path
from quarry.streaming.sinks import drain, stream_to_files
from quarry.streaming.sources import stream_csv

# Declared schema of the staged test rows.
TEST_ROW_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("gender", T.LongType()),
        T.StructField("age_new", T.IntegerType()),
        T.StructField("NBFI", T.DoubleType()),
        T.StructField("EBFI", T.DoubleType()),
        T.StructField("OBFI", T.DoubleType()),
        T.StructField("ABFI", T.DoubleType()),
        T.StructField("CBFI", T.DoubleType()),
        T.StructField("nar_sum", T.DoubleType()),
    ]
)


def score_stream(model: PipelineModel, stream: DataFrame) -> DataFrame:
    """Apply the fitted pipeline to a stream, keeping id, label and prediction."""
    return ml.score(model, stream, ["response_id", survey.LABEL])


def survey_stream_predictions(
    spark: SparkSession, data_dir: str, root: str | None = None, n_shards: int = 20, model_path: str | None = None
) -> DataFrame:
    """Stage the test rows as shards and score them as a stream into a named table.

    The table ``survey_stream_predictions`` answers queries while the stream runs; the
    checkpoint and the sink's log of committed files make a restart skip files already
    scored.  Called again with the same ``root``, the job goes on with the model and the
    shards it finds there.  ``model_path`` names a model kept by an earlier fit.  A row that
    lacks a trait has no prediction.  Returns the table after the stream has drained.
    """
    root = root or scratch_path(spark, "survey_stream")
    if not model_path:
        model_path = f"{root}/model"
        if not path_exists(spark, f"{model_path}/stages"):
            survey.save_survey_model(spark, data_dir, model_path)
    test_rows = survey.test_rows(spark, data_dir).select([f.name for f in TEST_ROW_SCHEMA.fields])
    if not path_exists(spark, f"{root}/shards/_SUCCESS"):
        write_csv_shards(test_rows, f"{root}/shards", n_shards)
    stream = stream_csv(spark, f"{root}/shards", TEST_ROW_SCHEMA)
    scored = score_stream(PipelineModel.load(model_path), stream)
    drain(stream_to_files(scored, f"{root}/predictions", f"{root}/checkpoint", "survey_stream_predictions"))
    return spark.read.parquet(f"{root}/predictions")


def survey_stream_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and RMSE of all predictions the drained scoring stream delivered."""
    preds = survey_stream_predictions(spark, data_dir)
    err = F.col("nar_sum") - F.col("prediction")
    return preds.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
