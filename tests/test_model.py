"""Tests for features, metrics and models.

Fitted models have no exact expected output, so the tests check their properties instead.
Except for the default model test, models use few trees to keep the suite fast.
"""

import logging
import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from ridedemand.config import ModelSettings
from ridedemand.jobs.weights import (
    MODEL_LOG,
    backfill_weights,
    log_fit_metrics,
    train_and_store_weights,
)
from ridedemand.model import week
from ridedemand.model.boosting import fit_demand_model
from ridedemand.model.features import (
    encode_first_seen,
    ordered_split,
    build_training_data,
)
from ridedemand.model.nightly import fit_demand
from ridedemand.model.tuning import tune_demand_model
from ridedemand.operators.metrics import (
    fit_metrics,
    add_quality_flag,
    min_max_scale_weights,
)
from ridedemand.operators.ranking import add_global_row_number
from ridedemand.queries import models
from ridedemand.queries.inputs import AS_OF
from ridedemand.queries.sql_parts import DAILY_CTES, service_day_sql
from ridedemand.queries.weights import COUNT_WEIGHTS_SQL
from ridedemand.runtime import create_small_df
from ridedemand.schemas import CELL_KEY, DEMAND, HISTORY, SNAPSHOT, STANDS
from tests.build import (
    parse_ts,
    make_dispatch,
    make_df,
    make_request,
    make_rides,
    stand,
    weight,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql

FAST_MODEL_SETTINGS = ModelSettings(trees=3)
BAND_DEMAND = (40, 5, 25, 10, 1)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic demand for five weekdays that depends only on the time band."""
    cells = [
        (f"s{i}", day, 0, band, demand)
        for i in range(4)
        for day in range(5)
        for band, demand in enumerate(BAND_DEMAND)
    ]
    return create_small_df(spark, cells, DEMAND.schema)


def mean_squared_error(errors) -> float:
    return (errors**2).mean()


def test_label_encoding_follows_order_of_first_appearance(spark):
    df = create_small_df(
        spark, enumerate(["B", "A", "B", None, "C"]), "n int, name string"
    )
    encoded = sorted(
        collect_rows(encode_first_seen(df, "name", ["n"]).select("n", "name_encoded"))
    )
    assert [code for _, code in encoded] == [0, 1, 0, -1, 2]


def test_rows_are_numbered_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_global_row_number(
        spark.range(1000).selectExpr("999 - id AS key"), ["key"], "position"
    )
    assert_same_rows(numbered_df, [(i, i) for i in range(1000)])


@pytest.mark.parametrize(
    ("size", "train", "test"), [(49, 49, 49), (50, 40, 10), (51, 40, 11)]
)
def test_holdout_split_requires_at_least_fifty_rows(spark, size, train, test):
    split_df = ordered_split(spark.range(size), ["id"])
    assert_same_rows(
        split_df, [(i, i, i < train, i >= size - test) for i in range(size)]
    )


@pytest.mark.parametrize(
    ("scores", "weights"), [([2, 4, 10], [0.0, 0.25, 1.0]), ([3, 3], [1.0, 1.0])]
)
def test_min_max_scaling(spark, scores, weights):
    scaled_df = min_max_scale_weights(
        create_small_df(spark, zip(scores), "score int"), "score"
    )
    assert_same_rows(scaled_df, list(zip(scores, weights)))


def test_regression_metrics_handle_edge_cases(spark):
    cases = {
        "poor": [(1, 1), (2, 3), (3, 2), (4, 6)],
        "constant, exact": [(1, 1), (1, 1)],
        "constant, off": [(1, 1), (1, 2)],
        "single": [(1, 3)],
        "huge, as good as the mean": [(10**12, 10**12 + 1), (10**12 + 2, 10**12 + 1)],
    }
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    grouped = create_small_df(spark, rows, "name string, y bigint, p bigint").groupBy(
        "name"
    )
    assert_same_rows(
        add_quality_flag(grouped.agg(*fit_metrics("y", "p"))),
        [
            ("poor", 1.0, math.sqrt(1.5), -0.2, True),
            ("constant, exact", 0.0, 0.0, 1.0, False),
            ("constant, off", 0.5, math.sqrt(0.5), 0.0, False),
            ("single", 2.0, 2.0, math.nan, False),
            ("huge, as good as the mean", 1.0, 1.0, 0.0, False),
        ],
    )


def test_default_model_has_100_shallow_trees_and_learns_synthetic_pattern(planted):
    features_df = build_training_data(planted)
    model = fit_demand_model(features_df.where("in_train"))
    assert (
        model.trees.getNumTrees == 100
        and max(tree.depth for tree in model.trees.trees) <= 4
    )
    assert model.rmse_by_tree_count(features_df.where("in_test"))[100] < 0.1
    importances = model.importances()
    assert (
        max(importances, key=importances.get) == "time_zone"
        and importances["is_weekend"] == 0
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    store, planted, caplog
):
    inverted_holdout_df = planted.withColumn(
        "demand", F.expr("if(day_of_week = 4, 41 - demand, demand)")
    )
    baseline_fit = fit_demand(planted, FAST_MODEL_SETTINGS)
    inverted_fit = fit_demand(inverted_holdout_df.repartition(3), FAST_MODEL_SETTINGS)
    assert_same_rows(
        *(
            fit.predictions().select(*CELL_KEY, "prediction")
            for fit in (baseline_fit, inverted_fit)
        )
    )

    with caplog.at_level(logging.WARNING):
        log_fit_metrics(store, baseline_fit, parse_ts("2026-05-01"))
        assert "holdout R2" not in caplog.text
        log_fit_metrics(store, inverted_fit, parse_ts("2026-05-02"))
    assert "holdout R2" in caplog.text
    log_df = store.read(MODEL_LOG).selectExpr(
        "run_at", "low_quality", "size(importances)"
    )
    assert_same_rows(
        log_df, [(parse_ts("2026-05-01"), False, 4), (parse_ts("2026-05-02"), True, 4)]
    )


def test_constant_demand_yields_unit_weights_and_zero_feature_importance(
    spark, planted
):
    fit = fit_demand(planted.where("time_zone = 0"), FAST_MODEL_SETTINGS)
    assert collect_rows(fit.metrics()) == [(20, 20, False, 0.0, 0.0, 1.0, False)]
    assert set(fit.importances.values()) == {0}
    weights_df = fit.weights(make_df(spark, STANDS, []), AS_OF)
    assert collect_rows(weights_df.select("weight", "latitude")) == [(1.0, None)] * 20


def test_single_cell_yields_finite_rmse_and_unit_weight(spark, planted):
    fit = fit_demand(planted.limit(1), ModelSettings(trees=10))
    metrics = fit.metrics().first()
    assert (
        math.isfinite(metrics.rmse)
        and math.isnan(metrics.r2)
        and not metrics.low_quality
    )
    assert collect_rows(
        fit.weights(make_df(spark, STANDS, []), AS_OF).select("weight")
    ) == [(1.0,)]


def test_empty_demand_skips_training_and_writes_nothing(spark, store):
    empty_df = make_df(spark, DEMAND, [])
    fit = fit_demand(empty_df)
    results = (
        fit.predictions(),
        fit.metrics(),
        fit.feature_importance(),
        tune_demand_model(empty_df),
    )
    assert all(result.isEmpty() for result in results)
    assert (
        train_and_store_weights(store, empty_df, make_df(spark, STANDS, []), AS_OF) == 0
    )
    assert not store.has(SNAPSHOT) and not store.has(HISTORY)


def test_stand_weights_cover_all_demand_cells_and_are_normalized(spark, folder):
    weights_df = models.stand_weights(spark, folder, settings=FAST_MODEL_SETTINGS)
    assert_matches_sql(
        weights_df.drop("weight"),
        folder,
        f"SELECT * EXCLUDE (weight) FROM ({COUNT_WEIGHTS_SQL})",
    )
    cells = weights_df.toPandas().merge(
        run_sql(folder, models.TRAINING_FRAME_SQL).to_pandas(), on=CELL_KEY
    )
    assert (cells.weight.min(), cells.weight.max()) == (0, 1)
    assert cells[cells.in_train].weight.corr(cells[cells.in_train].demand) > 0


def test_tuning_rmse_of_truncated_ensemble_matches_standalone_fit(planted):
    trials = tune_demand_model(planted, depths=(1, 2), tree_counts=(2, 4)).toPandas()
    trials = trials.set_index(["max_depth", "trees"])
    assert (
        trials.index[trials.is_best].tolist() == [trials.test_rmse.idxmin()] == [(2, 4)]
    )
    standalone_metrics = (
        fit_demand(planted, ModelSettings(trees=2, depth=1)).metrics().first()
    )
    assert trials.test_rmse[1, 2] == pytest.approx(standalone_metrics.rmse)
    assert set(zip(trials.train_rows, trials.test_rows)) == {(80, 20)}


def test_full_week_weights_cover_every_stand_and_time_slot(spark, folder):
    weights_df = models.full_week_weights(spark, folder, FAST_MODEL_SETTINGS)
    expected_sql = f"""
        WITH {DAILY_CTES}
        SELECT stand_id, day_of_week, time_zone, coalesce(sum(demand), 0)::BIGINT AS demand
        FROM (SELECT id AS stand_id, (n // 5)::INT AS day_of_week, (n % 5)::INT AS time_zone
            FROM taxi_stands, range(35) slots(n))
        LEFT JOIN daily USING (stand_id, day_of_week, time_zone) GROUP BY ALL
    """
    assert_matches_sql(weights_df.select(*CELL_KEY, "demand"), folder, expected_sql)
    cells = weights_df.toPandas()
    assert (cells.weight.min(), cells.weight.max()) == (0, 1)
    assert mean_squared_error(cells.demand - cells.prediction) < cells.demand.var(
        ddof=0
    )


@pytest.mark.parametrize(
    ("when", "total"), [("2026-05-22 17:00", 0), ("2026-05-22 16:59:59.999999", 1)]
)
def test_forecast_handles_zero_or_one_training_pickup(spark, when, total):
    rides = make_rides(
        spark, [make_dispatch(1, when)], [make_request(1)], [stand("A", 37.5, 127.0)]
    )
    cells = week.forecast_demand(rides, AS_OF).toPandas()
    assert (len(cells), cells.actual.sum()) == (35, 1 - total)
    assert cells.forecast.sum() == pytest.approx(total)


@pytest.mark.parametrize("when", ["2026-05-05 03:00", "2026-05-20 03:00"])
def test_extra_pickup_in_peak_week_changes_forecast(spark, when):
    stands = [stand("A", 37.5, 127.0), stand("B", 37.6, 127.1)]
    requests = [make_request(1), make_request(2, 37.6, 127.1)]
    baseline_dispatches = [
        make_dispatch(n, f"2026-05-{day:02} 03:00")
        for n in (1, 2)
        for day in (6, 13, 20)
    ]

    def get_max_forecast(peak_pickups: int) -> float:
        rides = make_rides(
            spark,
            baseline_dispatches + [make_dispatch(1, when)] * peak_pickups,
            requests,
            stands,
        )
        forecast_df = week.forecast_demand(rides, AS_OF).where("stand_id = 'A'")
        return forecast_df.agg(F.max("forecast")).first()[0]

    assert get_max_forecast(51) != pytest.approx(get_max_forecast(50), rel=1e-6)


def test_backfill_covers_exactly_the_missing_days(spark, folder):
    backfill_df = models.backfill_weights(
        spark, folder, settings=replace(FAST_MODEL_SETTINGS, trees=1)
    )
    expected_sql = f"""
        WITH {DAILY_CTES}
        SELECT service_day, stand_id, time_zone, day_of_week, latitude, longitude, demand,
            timezone('Asia/Seoul', service_day + INTERVAL 26 HOUR) AS created_at
        FROM daily JOIN taxi_stands ON id = stand_id
        WHERE service_day <= DATE '2026-05-29'
            AND service_day + 1 NOT IN (
                SELECT {service_day_sql("h.created_at")} FROM stand_weight_history h)
    """
    assert_matches_sql(backfill_df.drop("weight"), folder, expected_sql)
    weight_ranges_df = (
        backfill_df.groupBy("service_day")
        .agg(F.min("weight"), F.max("weight"))
        .drop("service_day")
    )
    assert set(collect_rows(weight_ranges_df)) <= {(0, 1), (1, 1)}

    correlations = []
    for _, day_cells in (
        backfill_df.drop("created_at").toPandas().groupby("service_day")
    ):
        sorted_cells = day_cells.sort_values(["day_of_week", "time_zone", "stand_id"])
        train = (
            sorted_cells[: len(day_cells) * 4 // 5]
            if len(day_cells) >= 50
            else day_cells
        )
        if train.demand.nunique() > 1 and train.weight.nunique() > 1:
            correlations.append(train.weight.corr(train.demand))
    assert correlations and min(correlations) > 0


def test_backfill_is_idempotent(spark, store, planted):
    days = [date(2026, 5, 28), date(2026, 5, 29), date(2026, 5, 30)]
    daily_df = planted.withColumn("service_day", F.explode(F.lit(days)))
    stands_df = make_df(spark, STANDS, [])
    store.append(HISTORY, make_df(spark, HISTORY, [weight("A", "2026-05-29 16:59:59")]))
    backfill_df = backfill_weights(
        store, daily_df, stands_df, AS_OF, settings=FAST_MODEL_SETTINGS
    )
    assert collect_rows(backfill_df) == [
        (date(2026, 5, 29), parse_ts("2026-05-29 17:00"))
    ]
    assert backfill_weights(
        store, daily_df, stands_df, AS_OF, settings=FAST_MODEL_SETTINGS
    ).isEmpty()
    assert store.read(HISTORY).count() == 101
