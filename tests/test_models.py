"""Tests for the ML models: goodness of fit, holdout accuracy and detection of injected anomalies."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from heftbook.plans import learning
from heftbook.queries import REPORT_DAY, daily_sql, portfolios
from heftbook.queries.shared_sql import DAILY_CTES
from heftbook.sources.archive import Archive
from heftbook.sources.schemas import DAILY_HOLDINGS, DAILY_PRICES
from tests.comparison import assert_rows, assert_results_equal, run_sql, to_arrow_table
from tests.inputs import make_df

WEIGHT_COLUMNS = ["weight_top1", "weight_top2", "weight_top10"]
EXAMPLES_SQL = f"""
    WITH {DAILY_CTES}, weights AS (FROM ({daily_sql.TOP_WEIGHT_HISTORY}) WHERE top_n_weight IS NOT NULL)
    SELECT today.dt, today.account_id, today.top_n_weight AS weight, later.top_n_weight > 0.800000001 AS breached
    FROM weights today JOIN days USING (dt)
    JOIN weights later ON later.dt = next_dt AND later.account_id = today.account_id"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def archive(request, data_root):
    return str(data_root / request.param)


def test_segments_are_compact_and_ordered_by_concentration(spark, archive):
    segments = to_arrow_table(portfolios.account_concentration_segments(spark, archive))

    profiles = run_sql(
        f"FROM ({daily_sql.CONCENTRATION_PROFILE}) WHERE dt = '{REPORT_DAY}'", archive
    )
    assert_results_equal(
        segments.drop_columns("segment"),
        profiles.select(["account_id", *WEIGHT_COLUMNS]),
    )
    points = segments.select(WEIGHT_COLUMNS).to_pandas().to_numpy()
    labels = segments["segment"].to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 1]) > 0).all()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_breach_model_beats_base_rate_on_holdout_days(spark, archive):
    scored = to_arrow_table(portfolios.next_day_breach_model(spark, archive))

    split_day = portfolios.FIRST_SCORED_DAY
    assert_results_equal(
        scored.drop_columns("probability"),
        run_sql(f"FROM ({EXAMPLES_SQL}) WHERE dt >= '{split_day}'", archive),
    )
    base_rate = (
        run_sql(f"FROM ({EXAMPLES_SQL}) WHERE dt < '{split_day}'", archive)["breached"]
        .to_numpy()
        .mean()
    )
    breached = scored["breached"].to_numpy()
    probability = scored["probability"].to_numpy()
    assert 0 <= probability.min() <= probability.max() <= 1
    assert np.mean((probability - breached) ** 2) <= 0.7 * np.mean(
        (base_rate - breached) ** 2
    )


def test_breach_features_do_not_leak_future_data(spark, awkward_archive):
    holdings, prices = Archive(spark, awkward_archive).daily_tables()
    is_past = F.col("dt") <= "2025-05-06"
    perturbed_holdings = holdings.withColumn(
        "volume", F.when(is_past, F.col("volume")).otherwise(F.signum("volume"))
    )

    features, perturbed_features = (
        learning.breach_examples(df, prices)
        .where(is_past)
        .select("dt", "account_id", F.posexplode("signals"))
        for df in (holdings, perturbed_holdings)
    )

    assert_results_equal(features, perturbed_features)


def test_models_handle_insufficient_training_data(spark):
    days = ["2025-05-08", "2025-05-09"]
    holdings = make_df(
        spark,
        DAILY_HOLDINGS,
        [(account, "A", "Long", 1, day) for account in (1, 2) for day in days],
    )
    prices = make_df(spark, DAILY_PRICES, [("A", 1, None, day) for day in days])

    assert_rows(
        learning.account_segments(holdings, prices).select("segment").distinct(), [(0,)]
    )
    assert_rows(learning.account_segments(holdings.limit(0), prices), [])
    assert_rows(
        learning.next_day_breaches(holdings, prices, days[0]).select("probability"),
        [(1.0,), (1.0,)],
    )


def test_flags_only_injected_anomalies_and_reports_their_cause(spark):
    rng = Random(0)
    days = [f"2025-04-{day_of_month:02}" for day_of_month in range(1, 21)]
    price_factor = {(1, days[5]): 10}
    volume_factor = {(2, days[8]): 10, **{(3, day): 10 for day in days[-3:]}}
    holdings, prices = [], []
    for account in range(1, 7):
        for day in days if account < 6 else days[:3]:
            for i in range(4):
                anomaly_key = (account, day) if i == 0 else None
                instrument = f"I{account}-{i}"
                price = rng.uniform(9.8, 10.2) * price_factor.get(anomaly_key, 1)
                holdings.append(
                    (
                        account,
                        instrument,
                        "Long",
                        100 * volume_factor.get(anomaly_key, 1),
                        day,
                    )
                )
                prices.append((instrument, price, f"{day} 15:00:00", day))

    scores = learning.anomaly_scores(
        make_df(spark, DAILY_HOLDINGS, holdings), make_df(spark, DAILY_PRICES, prices)
    )

    assert_rows(
        scores.where("is_anomaly").select("account_id", "dt", "likely_cause"),
        [
            (1, days[5], "price"),
            (2, days[8], "booking"),
            *[(3, day, "behaviour") for day in days[-3:]],
        ],
    )
    assert_rows(scores.where("score IS NULL").select("account_id").distinct(), [(6,)])


def test_null_close_and_trading_halt_are_flagged_as_price_anomalies(spark):
    days = [f"2025-04-{day_of_month:02}" for day_of_month in range(1, 26)]
    unpriced_days = {1: days[5:6], 2: days[8:11], 3: days[:9], 4: days[-9:]}
    keys = [
        (account, f"I{account}-{i}", day)
        for account in unpriced_days
        for i in range(2)
        for day in days
    ]
    unpriced_keys = [
        (account, f"I{account}-0", day)
        for account in unpriced_days
        for day in unpriced_days[account]
    ]
    holdings = [
        (account, instrument, "Long", 100, day) for account, instrument, day in keys
    ]
    prices = [
        (key[1], 10, None, key[2]) for key in keys if key not in unpriced_keys
    ] + [("I1-0", None, None, days[5])]

    scores = learning.anomaly_scores(
        make_df(spark, DAILY_HOLDINGS, holdings), make_df(spark, DAILY_PRICES, prices)
    )

    anomalies = scores.where("is_anomaly").select("account_id", "dt", "likely_cause")
    assert_rows(
        anomalies, [(account, day, "price") for account, _, day in unpriced_keys]
    )


def test_every_account_day_with_market_value_is_scored(spark, awkward_archive):
    scores = portfolios.concentration_anomaly_scores(spark, awkward_archive)

    expected = run_sql(
        f"FROM ({daily_sql.TOP_WEIGHT_HISTORY}) WHERE market_value IS NOT NULL",
        awkward_archive,
    )
    assert_results_equal(scores.select(expected.column_names), expected)
