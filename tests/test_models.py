import datetime
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from spellgrid import Absolute, DailySeries
from spellgrid.models.gumbel import fit_gumbel
from spellgrid.models.persistence import build_run_features
from spellgrid.models.quantile_mapping import mapped_distribution
from spellgrid.models.regimes import assign_regimes, fit_regimes
from spellgrid.operators.calibration import calibrate
from spellgrid.operators.episodes import connected_components, build_episodes
from spellgrid.plans import statistics
from spellgrid.sources.inputs import SCHEMAS
from tests.support import (
    ABSENT,
    brute_force_daily,
    brute_force_runs,
    write_data_dir,
    make_dataframe,
    observations,
    parse_date,
    series_rows,
    collect_sorted,
)


def test_gumbel_fits_solve_likelihood_equations(spark):
    samples = {
        "drawn": np.random.default_rng(3).gumbel(310, 2, 300),
        "one high": np.array([300.0] * 9 + [300.015625]),
        "one low": np.array([300.0] * 50 + [100.0]),
        "all equal": np.full(12, 300.0),
        "too few": np.arange(9.0),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    fits = fit_gumbel(
        make_dataframe(spark, rows, "name STRING, value DOUBLE"), ["name"], 10
    ).collect()
    assert {fit.name for fit in fits} == {"drawn", "one high", "one low"}
    for fit in fits:
        z = (samples[fit.name] - fit.location) / fit.scale
        assert np.mean(np.exp(-z)) == pytest.approx(1, rel=1e-9)
        assert np.mean(z * (1 - np.exp(-z))) == pytest.approx(1, rel=1e-9)


def test_quantile_mapping_matches_brute_force(spark):
    rng = random.Random(5)
    training, future = (
        [float(rng.randint(low, high)) for _ in range(count)]
        for low, high, count in ((-5, 20, 37), (-9, 25, 80))
    )
    sites = {
        n: sorted(float(rng.randint(-3, 9)) for _ in range(n)) for n in (1, 7, 37, 120)
    }
    expected = Counter()
    for site, readings in sites.items():
        for value in future:
            k = sum(training_value <= value for training_value in training)
            rank = max(1, math.ceil(k * len(readings) / len(training)))
            expected[site, readings[rank - 1]] += 1

    readings = [
        (site, 0.0, 0.0, value) for site, values in sites.items() for value in values
    ]
    model_rows = [(0.0, 0.0, v, False) for v in training] + [
        (0.0, 0.0, v, True) for v in future
    ]
    cell_ddl = "lat DOUBLE, lon DOUBLE, value DOUBLE"
    mapped_df = mapped_distribution(
        make_dataframe(
            spark, [*readings, (999, 1.0, 1.0, 5.0)], f"site INT, {cell_ddl}"
        ),
        ["site"],
        make_dataframe(
            spark,
            [*model_rows, (1.0, 1.0, 5.0, True)],
            f"{cell_ddl}, is_future BOOLEAN",
        ),
    )
    assert (
        Counter({(row.site, row.value): row.mapped for row in mapped_df.collect()})
        == expected
    )


def test_cells_are_assigned_to_nearest_stored_centroid(spark, data_dir, warehouse):
    labelled_df = statistics.cell_regime_clusters(spark, data_dir, warehouse)
    cells_pdf = labelled_df.toPandas().set_index(["lat", "lon"]).sort_index()
    features = list(statistics.REGIME_FEATURES)
    archive_pdf = pd.read_parquet(f"{data_dir}/observations.parquet")
    expected = (
        archive_pdf.groupby(["lat", "lon"])
        .trefhtmx.quantile([0.02, 0.5, 0.98])
        .unstack()
    )
    np.testing.assert_allclose(cells_pdf[features], expected, rtol=1e-12)

    means = cells_pdf.groupby("regime").mean()
    assert list(means.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        cells_pdf[features].to_numpy()[:, None] - means.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(cells_pdf.regime)
    centroids_df = spark.table(f"{warehouse.database}.regime_centres")
    assert collect_sorted(
        assign_regimes(labelled_df.drop("regime"), centroids_df, features)
    ) == collect_sorted(labelled_df)


@pytest.mark.parametrize(
    "values", [[], [5.0, 5.0], [1.0, 1.0, 1.001, 900.0], [1.0, math.inf]]
)
def test_fewer_than_k_distinct_points_get_one_regime_each(spark, values):
    labelled_df = fit_regimes(
        make_dataframe(spark, [(v,) for v in values], "x DOUBLE"), ["x"], k=4
    )
    regimes = sorted(regime for _, regime in set(collect_sorted(labelled_df)))
    assert regimes == list(range(len(set(values))))


def test_forecast_beats_base_rate_on_held_out_years(spark, tmp_path, warehouse):
    rng, rows, baseline_rows = np.random.default_rng(11), [], []
    for member in range(12):
        anomalies = [0.0]
        for noise in rng.normal(0, 1.5, 2900):
            anomalies.append(0.8 * anomalies[-1] + noise)
        rows += series_rows(np.add(anomalies, 300), "2051-01-01", (member, 10.0, 0.0))
        baseline_rows.append((member, 10.0, 0.0, "trefhtmx", 0.98, 302.0))
    rows += series_rows([305] * 3, "2054-12-31", (99, 10.0, 0.0))
    baseline_rows.append((99, 10.0, 0.0, "trefhtmx", 0.98, 302.0))
    input_dir = write_data_dir(
        tmp_path,
        observations=observations(spark, rows),
        baseline_thresholds=make_dataframe(
            spark, baseline_rows, SCHEMAS["baseline_thresholds"]
        ),
    )
    forecast_df = statistics.event_persistence_forecast(spark, input_dir, warehouse)

    runs = [
        (key[0], run[0], len(run) >= 3)
        for key, daily in sorted(brute_force_daily(rows).items())
        for run in brute_force_runs(daily, 302)
    ]
    held_out = [run for run in runs if run[1].year >= 2055]
    assert (
        collect_sorted(forecast_df, "member_id", "start_day", "became_event")
        == held_out
    )
    predictions_pdf = forecast_df.toPandas()
    base_rate = np.mean(
        [became_event for _, day, became_event in runs if day.year < 2055]
    )
    brier_score = np.mean(
        (predictions_pdf.probability - predictions_pdf.became_event) ** 2
    )
    assert brier_score < np.mean((base_rate - predictions_pdf.became_event) ** 2)
    scores = spark.table(f"{warehouse.database}.forecast_scores").first()
    assert scores.training_runs == len(runs) - len(held_out)
    assert scores.model_error == pytest.approx(brier_score)
    assert (
        LogisticRegressionModel.load(warehouse.path("persistence_model")).numFeatures
        > 0
    )


def test_run_features_do_not_leak_future_data(spark):
    history = [3, 8, ABSENT, 9, 12]
    rows = series_rows([*history, 12, 12, 1]) + series_rows(
        [*history, 1], key=(2, 0.0, 0.0)
    )
    series = Absolute(10).attach(
        DailySeries.from_observations(observations(spark, rows))
    )
    long_run, short_run = build_run_features(series).orderBy("member_id").collect()
    assert (long_run.became_event, short_run.became_event) == (True, False)
    assert long_run.signals == short_run.signals


def test_calibration_matches_brute_force(spark):
    rng = random.Random(2)
    rows = series_rows([9, 9, ABSENT, 9], key=(1, 0.0, 9.0))
    for key in [(member, 0.0, float(lon)) for member in (1, 2) for lon in range(6)]:
        rows += series_rows(
            [rng.choice([*range(15), ABSENT]) for _ in range(60)], key=key
        )
    series, expected = brute_force_daily(rows), []
    for lon in sorted({key[2] for key in series}):
        members = [daily for key, daily in series.items() if key[2] == lon]
        observed_days = sum(map(len, members))
        best = (None, None, None)
        for level in sorted({value for daily in members for value in daily.values()}):
            run_lengths = [
                len(run) for daily in members for run in brute_force_runs(daily, level)
            ]
            event_lengths = [length for length in run_lengths if length >= 3]
            if 10 * sum(event_lengths) >= observed_days:
                best = level, len(event_lengths), sum(event_lengths)
        expected.append((lon, observed_days, *best))
    result_df = calibrate(
        DailySeries.from_observations(observations(spark, rows)), one_day_in=10
    )
    assert collect_sorted(result_df.drop("event_kind", "lat")) == expected


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(n, 100) for n in range(100, 200)]
    edges_df = make_dataframe(
        spark, [*chain, *star, (500, 501), (501, 500)], "a BIGINT, b BIGINT"
    )
    components = {}
    for node, component_id in collect_sorted(connected_components(edges_df)):
        components.setdefault(component_id, []).append(node)
    assert list(components.values()) == [
        list(range(61)),
        list(range(100, 200)),
        [500, 501],
    ]


def test_episodes_require_overlapping_days_adjacent_cells_and_same_member(spark):
    def make_event(member, lat, lon, start_day, peak=1.0):
        start = datetime.date(2006, 1, start_day)
        return member, lat, lon, start, start + datetime.timedelta(days=2), 3, peak

    connected = [
        make_event(1, 0, 0, 1),
        make_event(1, -0.125, 0.125, 3, peak=7.0),
        make_event(1, 0, 0, 5),
    ]
    isolated = [
        make_event(1, 0, 0.125, 8),
        make_event(1, 0.13, 0, 1),
        make_event(2, 0, 0, 1),
    ]
    ddl = "member_id INT, lat DOUBLE, lon DOUBLE, start_day DATE, end_day DATE, duration INT"
    episodes = collect_sorted(
        build_episodes(
            make_dataframe(spark, connected + isolated, f"{ddl}, peak DOUBLE")
        )
    )
    assert episodes[0] == (
        1,
        parse_date("2006-01-01"),
        0,
        0,
        parse_date("2006-01-07"),
        3,
        2,
        9,
        7.0,
    )
    assert [event_count for *_, event_count, _, _, _ in episodes[1:]] == [1, 1, 1]
