"""Concentration models: account segmentation, next-day breach prediction and anomaly detection."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.operators.joins import lookup_join
from heftbook.plans.calendar import trading_days
from heftbook.plans.concentration import concentration_profile
from heftbook.plans.limits import WEIGHT_LIMIT, daily_weights, is_breach
from heftbook.plans.valuation import (
    ACCOUNT_DAY,
    INSTRUMENT_DAY,
    closing_prices,
    aggregate_account_values,
    with_holding_value,
)
from heftbook.session import materialize

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Floors on the standard deviation, so that near-constant accounts are not flagged for negligible changes.
_MIN_WEIGHT_SPREAD = 0.02
_MIN_VALUE_SPREAD = 0.05
# A closing price is an outlier if it is above or below the centred rolling median by more than this factor.
_SUSPECT_FACTOR = 2.0
_CLOSES_EITHER_SIDE = 3


def account_segments(
    holdings: DataFrame, prices: DataFrame, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster accounts by their top-1, top-2 and top-10 weights with k-means.

    Segments are numbered by ascending top-2 weight, so segment 0 is the most diversified.
    """
    weight_cols = ["weight_top1", "weight_top2", "weight_top10"]
    profiles = materialize(
        concentration_profile(holdings, prices, sizes=[1, 2, 10]).select(
            *ACCOUNT_DAY, *weight_cols
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*weight_cols))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=1e-3).fit(features_df)
    centers = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centers)),
        key=lambda cluster: centers[cluster][weight_cols.index("weight_top2")],
    )
    segment = F.array_position(F.lit(sorted_clusters), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *ACCOUNT_DAY, *weight_cols, segment.cast("int").alias("segment")
    )


def breach_examples(
    holdings: DataFrame, prices: DataFrame, limit: float = WEIGHT_LIMIT
) -> DataFrame:
    """Build features (`signals`) and a next-day label (`breached`) for each account and day with a next-day weight."""
    account_window = Window.partitionBy("account_id").orderBy("dt")
    trailing_week = account_window.rowsBetween(-4, Window.currentRow)
    weight = F.col("weight")
    in_breach = is_breach(weight, limit).cast("double")

    def scale_margin(scale: float) -> Column:
        # Short positions produce weights far outside [0, 1]; tanh keeps these outliers from dominating the fit.
        return F.tanh((weight - limit) / scale)

    features = F.array(
        in_breach,
        scale_margin(0.02),
        scale_margin(0.2),
        F.avg(scale_margin(0.1)).over(trailing_week),
    )
    label = F.when(
        F.lead("dt").over(account_window) == F.col("next_dt"),
        is_breach(F.lead(weight).over(account_window), limit),
    )
    examples = (
        daily_weights(holdings, prices)
        .join(trading_days(holdings), "dt")
        .select(
            *ACCOUNT_DAY, weight, features.alias("signals"), label.alias("breached")
        )
    )
    return examples.filter(all_not_null("breached"))


def next_day_breaches(
    holdings: DataFrame,
    prices: DataFrame,
    train_before: str,
    limit: float = WEIGHT_LIMIT,
) -> DataFrame:
    """Fit a logistic regression on days before `train_before` and predict a next-day breach `probability` for the rest.

    If the training set does not contain both classes, fall back to a persistence forecast of today's breach status.
    """
    examples = materialize(breach_examples(holdings, prices, limit)).withColumns(
        {
            "features": array_to_vector(F.col("signals")),
            "label": F.col("breached").cast("double"),
        }
    )
    train_df = examples.filter(F.col("dt") < train_before)
    test_df = examples.filter(F.col("dt") >= train_before)
    if train_df.select("breached").distinct().count() < 2:
        scored = test_df.withColumn(
            "probability", is_breach(F.col("weight"), limit).cast("double")
        )
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return scored.select(*ACCOUNT_DAY, "weight", "breached", "probability")


def _price_errors(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each instrument's closing price for every day it is held or quoted, with a `price_error` for outliers.

    The error is the deviation from a reference price: the centred rolling median or, during a long trading halt,
    the nearest close. A missing close contributes no holding value, so it is off by the full reference price.
    """
    close = F.col("last_price")
    instrument_window = Window.partitionBy("instrument_id").orderBy("dt")
    nearby_closes = F.sort_array(
        F.collect_list(close).over(
            instrument_window.rowsBetween(-_CLOSES_EITHER_SIDE, _CLOSES_EITHER_SIDE)
        )
    )
    reference_price = F.coalesce(
        F.get(nearby_closes, (F.size(nearby_closes) / 2).cast("int")),
        F.last(close, ignorenulls=True).over(instrument_window),
        F.first(close, ignorenulls=True).over(
            instrument_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )
    held_days = (
        holdings.filter(all_not_null("instrument_id"))
        .select(*INSTRUMENT_DAY)
        .distinct()
    )
    closes = (
        closing_prices(prices)
        .join(held_days, list(INSTRUMENT_DAY), "full")
        .withColumn("usual", reference_price)
    )
    is_plausible = close.between(
        F.col("usual") / _SUSPECT_FACTOR, F.col("usual") * _SUSPECT_FACTOR
    )
    error = F.when(is_plausible, 0).otherwise(
        F.coalesce(close, F.lit(0)) - F.col("usual")
    )
    return closes.select(*INSTRUMENT_DAY, close, error.alias("price_error"))


def anomaly_scores(
    holdings: DataFrame,
    prices: DataFrame,
    n: int = 2,
    threshold: float = 6.0,
    min_days: int = 5,
) -> DataFrame:
    """Score each day of the daily report against its account's baseline.

    The baseline is the median over the account's days. The `score` is the larger of two absolute
    robust z-scores: one for the weight and one for the market value on a logarithmic scale.
    Medians are used because the outliers being detected do not skew them. Accounts with fewer than
    `min_days` valued days get a null score.

    A day that scores above `threshold` is assigned the first matching `likely_cause`:

    * `price` if outlier or missing closing prices explain more than half of the deviation from the baseline value;
    * `behaviour` if an adjacent day is also anomalous;
    * `booking` otherwise, meaning a one-day spike in the holdings themselves.
    """
    valid_holdings = holdings.filter(all_not_null("account_id"))
    valued = with_holding_value(
        lookup_join(
            valid_holdings,
            materialize(_price_errors(valid_holdings, prices)),
            INSTRUMENT_DAY,
        )
    )
    report = aggregate_account_values(
        valued, n, mispriced=F.sum(F.abs(F.col("volume") * F.col("price_error")))
    )

    account_window = Window.partitionBy("account_id")
    baselines = {
        "usual_weight": F.median("top_n_weight").over(account_window),
        "usual_value": F.median("market_value").over(account_window),
    }
    deviations = {
        "weight_gap": F.abs(F.col("top_n_weight") - F.col("usual_weight")),
        "value_gap": F.abs(F.asinh("market_value") - F.asinh("usual_value")),
    }

    def compute_z_score(deviation_col: str, min_sigma: float) -> Column:
        return F.col(deviation_col) / F.greatest(
            F.median(deviation_col).over(account_window) * _MAD_TO_SIGMA,
            F.lit(min_sigma),
        )

    score = F.greatest(
        compute_z_score("weight_gap", _MIN_WEIGHT_SPREAD),
        compute_z_score("value_gap", _MIN_VALUE_SPREAD),
    )
    scored = (
        report.filter(all_not_null("market_value"))
        .withColumns(baselines)
        .withColumns(deviations)
        .withColumn(
            "score", F.when(F.count("*").over(account_window) >= min_days, score)
        )
        .withColumn("is_anomaly", (F.col("score") > threshold).eqNullSafe(True))
    )
    rolling_anomaly_count = F.count_if("is_anomaly").over(
        account_window.orderBy("dt").rowsBetween(-1, 1)
    )
    cause = (
        F.when(~F.col("is_anomaly"), None)
        .when(
            F.col("mispriced")
            > F.abs(F.col("market_value") - F.col("usual_value")) / 2,
            "price",
        )
        .when(rolling_anomaly_count > 1, "behaviour")
        .otherwise("booking")
    )
    return scored.select(
        *ACCOUNT_DAY,
        "top_n_weight",
        "market_value",
        *baselines,
        "score",
        "is_anomaly",
        cause.alias("likely_cause")
    )
