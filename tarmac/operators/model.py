"""A late-arrival model: the probability that a flight arrives 15 or more minutes late.

Features are only what is known before departure: carrier, scheduled departure hour,
month and weekday, each one-hot encoded (a route one-hot over-fits small routes and scored
worse on held-out flights). A regularized logistic regression from
Spark ML is fitted on the training flights, counted by features and label, and scores the
other flights by broadcasting its coefficients. The
category indexes are small (bounded by carriers, hours, months and weekdays), so nothing large
reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schema import KEY

CATEGORICAL: tuple[str, ...] = ("op_unique_carrier", "crs_dep_hour", "month", "day_of_week")


def model_features(flights: DataFrame) -> DataFrame:
    """Pre-departure feature columns as text categories (a null becomes its own category)."""
    return flights.withColumns({f"f_{c}": F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in CATEGORICAL})


def late_arrival_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexer = StringIndexer(inputCols=[f"f_{c}" for c in CATEGORICAL], outputCols=[f"i_{c}" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"i_{c}" for c in CATEGORICAL], outputCols=[f"v_{c}" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"v_{c}" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="flights", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_late_arrival(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on flights with a known arrival flag (label = arr_del15).

    Flights alike in every feature and in the label become one weighted row, so the flights are
    read once, and each iteration works on as many rows as there are combinations."""
    known = model_features(train.filter(F.col("arr_del15").isNotNull())).withColumn("label", F.col("arr_del15").cast("double"))
    rows = known.groupBy(*[f"f_{c}" for c in CATEGORICAL], "label").agg(F.count(F.lit(1)).alias("flights")).persist()
    try:
        return late_arrival_pipeline(reg_param).fit(rows)
    finally:
        rows.unpersist()


def score_late_arrival(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """p_late in [0, 1] for every flight key of `flights`."""
    scored = model.transform(model_features(flights))
    return scored.select(*KEY, vector_to_array("probability")[1].alias("p_late"))


def late_arrival_model(flights: DataFrame, train_year: int = 2023, score_year: int = 2024, reg_param: float = 0.01) -> DataFrame:
    """Learn from `train_year` flights, score every `score_year` flight with a known arrival flag."""
    model = fit_late_arrival(flights.filter(F.col("year") == train_year), reg_param)
    target = flights.filter((F.col("year") == score_year) & F.col("arr_del15").isNotNull())
    return score_late_arrival(model, target)
