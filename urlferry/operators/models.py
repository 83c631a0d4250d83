"""Models learned from past transfers, for scheduling and run estimates.

Both are Spark ML pipelines trained on what started before a cut-off instant
and applied to what started after it. Inputs are hashed into a vector of fixed
width, so the models don't grow with the number of hosts and need no list of
them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlferry.functions.urls import url_host, url_scheme
from urlferry.operators.attempt_log import classified
from urlferry.tables import read_table

TRAIN_BEFORE = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
# Category that stands for a missing host, scheme or worker.
NO_VALUE = "(none)"
# Width of the hashed inputs.
WIDTH = 1 << 12
# Regularisation strengths tried for the failure model.
REG_GRID = (0.03, 0.1, 0.3, 1.0)
# Regularisation strengths tried for the duration model.
TIME_REG_GRID = (0.0, 0.01, 0.1)
# Powers of ten of the size at which its effect on the duration may change.
SIZE_BENDS = range(3, 11)


def _utc_hour(ts: Column) -> Column:
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def _utc_weekday(ts: Column) -> Column:
    # 1970-01-01 was a Thursday; 0 = Monday.
    return F.pmod(F.floor(F.unix_seconds(ts) / 86400) + 3, F.lit(7)).cast("int")


def _hasher(cols: list[str]) -> FeatureHasher:
    """Texts count as categories, numbers as they are."""
    return FeatureHasher(inputCols=cols, outputCol="features", numFeatures=WIDTH)


def _cutoff(train_before: dt.datetime) -> Column:
    return F.lit(train_before).cast("timestamp")


def attempt_failure_model(log: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Probability that an attempt fails, from host, scheme, attempt number,
    Range use, UTC hour, weekday and worker; never from the outcome fields."""
    d = classified(log).select(
        "attempt_id", "started_at",
        F.coalesce(url_host("url"), F.lit(NO_VALUE)).alias("host"),
        F.coalesce(url_scheme("url"), F.lit(NO_VALUE)).alias("scheme"),
        F.coalesce(F.col("worker"), F.lit(NO_VALUE)).alias("worker"),
        F.log(F.col("attempt").cast("double")).alias("log_attempt"),
        (F.col("attempt") == 1).cast("string").alias("first"),
        _utc_hour(F.col("started_at")).cast("string").alias("hour"),
        _utc_weekday(F.col("started_at")).cast("string").alias("weekday"),
        F.col("range_start").isNull().cast("string").alias("no_range"),
        (F.col("kind") != "ok").cast("double").alias("label"),
    )
    cats = ["host", "scheme", "worker", "log_attempt", "first", "hour", "weekday", "no_range"]
    lr = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=100)
    pipe = Pipeline(stages=[_hasher(cats), lr])
    # Most inputs carry little signal; the regularisation is chosen on a
    # held-out part of the training period by log loss.
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build()
    search = TrainValidationSplit(
        estimator=pipe, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
    )
    train = d.where(F.col("started_at") < _cutoff(train_before))
    model = search.fit(train).bestModel
    scored = model.transform(d.where(F.col("started_at") >= _cutoff(train_before)))
    p = F.element_at(vector_to_array("probability"), 2)
    return scored.select("attempt_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_fail"))


def attempt_failure_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempt_failure_model(read_table(spark, tables_dir, "fetch_attempts"))


def transfer_time_model(times: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Duration of a transfer from its size, host, scheme, worker and UTC hour:
    a robust (Huber) linear model of log duration. Small files take as long as
    their connection and large ones as long as their bytes, so log size enters
    as a line that may bend at every power of ten. The regularisation is chosen
    on a held-out part of the training period by mean absolute error."""
    log_bytes = F.log1p(F.col("bytes_received").cast("double"))
    bends = [F.greatest(log_bytes - math.log(10.0**n), F.lit(0.0)).alias(f"above_1e{n}") for n in SIZE_BENDS]
    d = times.where(F.col("elapsed_ms") > 0).select(
        "transfer_id", "started_at",
        F.coalesce(url_host("url"), F.lit(NO_VALUE)).alias("host"),
        F.coalesce(url_scheme("url"), F.lit(NO_VALUE)).alias("scheme"),
        F.coalesce(F.col("worker"), F.lit(NO_VALUE)).alias("worker"),
        _utc_hour(F.col("started_at")).cast("string").alias("hour"),
        log_bytes.alias("log_bytes"), *bends,
        F.log(F.col("elapsed_ms").cast("double")).alias("label"),
    )
    inputs = ["host", "scheme", "worker", "hour", "log_bytes", *[f"above_1e{n}" for n in SIZE_BENDS]]
    lr = LinearRegression(featuresCol="features", labelCol="label", loss="huber", epsilon=1.05)
    pipe = Pipeline(stages=[_hasher(inputs), lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(TIME_REG_GRID)).build()
    search = TrainValidationSplit(
        estimator=pipe, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
        evaluator=RegressionEvaluator(labelCol="label", metricName="mae"),
    )
    model = search.fit(d.where(F.col("started_at") < _cutoff(train_before))).bestModel
    scored = model.transform(d.where(F.col("started_at") >= _cutoff(train_before)))
    return scored.select("transfer_id", F.exp("prediction").alias("pred_ms"))


def transfer_time_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_time_model(read_table(spark, tables_dir, "transfer_times"))
