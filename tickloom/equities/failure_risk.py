"""Predict failure-related delistings in the next quarter from quarterly price features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import quarter_end
from tickloom.functions.market import closing_price, market_cap
from tickloom.session import materialize

# Delisting code range for company failures, as opposed to acquisitions or exchange transfers.
FAILURE_CODES = (500, 599)
MIN_RETURNS_PER_SAMPLE = 20

FEATURES = (
    "log_growth",
    "last_month_log_growth",
    "log_volatility",
    "volatility_change",
    "log_price",
    "log_market_cap",
    "midpoint_share",
)

_RIDGE_PENALTY = 0.01
_MIN_DAILY_GROWTH = 0.01
_MAX_FEATURE_VALUE = 1e6


def build_quarterly_samples(daily_df: DataFrame, delistings_df: DataFrame) -> DataFrame:
    """Build features and a ``failed`` label for each security and quarter in which it traded and remained listed.

    Features use only data up to ``quarter_end``; the label covers only the following quarter.
    """

    def get_last_positive(value: Column) -> Column:
        return F.max_by(value, F.when(value > 0, F.col("date")))

    log_growth = F.when(
        F.isnotnull("ret"),
        F.log(F.greatest(1 + F.col("ret"), F.lit(_MIN_DAILY_GROWTH))),
    )
    in_last_month = F.last_day("date") == quarter_end("date")
    history_window = (
        Window.partitionBy("permno")
        .orderBy("quarter_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features_df = (
        daily_df.groupBy("permno", quarter_end("date").alias("quarter_end"))
        .agg(
            F.count("ret").alias("returns"),
            F.sum(log_growth).alias("log_growth"),
            F.sum(F.when(in_last_month, log_growth)).alias("last_month_log_growth"),
            F.log(F.stddev_samp("ret")).alias("log_volatility"),
            F.log(get_last_positive(closing_price())).alias("log_price"),
            F.log(get_last_positive(market_cap())).alias("log_market_cap"),
            F.avg((F.col("prc") < 0).cast("int")).alias("midpoint_share"),
        )
        .filter(F.col("returns") >= MIN_RETURNS_PER_SAMPLE)
        .withColumn(
            "volatility_change",
            F.col("log_volatility") - F.avg("log_volatility").over(history_window),
        )
    )
    first_delistings_df = delistings_df.groupBy("permno").agg(
        F.min("dlstdt").alias("first_exit")
    )
    failures_df = delistings_df.filter(F.col("dlstcd").between(*FAILURE_CODES)).select(
        "permno",
        F.date_sub(F.trunc("dlstdt", "quarter"), 1).alias("quarter_end"),
        F.lit(True).alias("failed"),
    )
    return (
        features_df.join(first_delistings_df, "permno", "left")
        .filter(F.isnull("first_exit") | (F.col("first_exit") > F.col("quarter_end")))
        .join(failures_df.distinct(), ["permno", "quarter_end"], "left")
        .select(
            "permno", "quarter_end", *FEATURES, F.isnotnull("failed").alias("failed")
        )
    )


def score_samples(
    samples_df: DataFrame, scoring_start: date, scoring_end: date
) -> DataFrame:
    """Fit a logistic regression on quarters before ``scoring_start`` and predict ``risk`` for the scoring period.

    Missing features are imputed with the training mean. If the training set does not contain both classes,
    no model is fitted and every sample gets the smoothed training failure rate.
    """
    finite_features = {
        name: F.when(F.abs(name) < _MAX_FEATURE_VALUE, F.col(name)) for name in FEATURES
    }
    samples_df = materialize(
        samples_df.withColumns(
            {**finite_features, "label": F.col("failed").cast("double")}
        ),
        "cases",
    )
    is_training = F.col("quarter_end") < scoring_start
    training_count, failure_count, *means = (
        samples_df.filter(is_training)
        .agg(F.count("*"), F.count_if("failed"), *map(F.avg, FEATURES))
        .first()
    )
    imputed_features = [
        F.coalesce(name, F.lit(mean or 0.0)) for name, mean in zip(FEATURES, means)
    ]
    samples_df = samples_df.withColumn(
        "features", array_to_vector(F.array(*imputed_features))
    )
    scored_df = samples_df.filter(
        F.col("quarter_end").between(scoring_start, scoring_end)
    )
    if 0 < failure_count < training_count:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
            samples_df.filter(is_training)
        )
        scored_df = model.transform(scored_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored_df = scored_df.withColumn(
            "risk", F.lit((failure_count + 1) / (training_count + 2))
        )
    return scored_df.select("permno", "quarter_end", "failed", "risk")
