import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from spellgrid.operators import quantiles
from spellgrid.operators.ensemble import detect_heat_waves_in_means
from spellgrid.operators.quantiles import exact_quantiles, order_statistics
from spellgrid.operators.running import with_running_totals
from spellgrid.operators.series import DailySeries
from spellgrid.scratch import stage
from tests.support import NAN, make_dataframe, collect_sorted

DDL = "name STRING, value DOUBLE"
PROBABILITIES = (0.0, 0.02, 0.5, 0.98, 1.0)


def samples():
    rng = np.random.default_rng(7)
    return {
        "kelvin": rng.normal(295, 8, 900),
        "rain": rng.exponential(1e-8, 300),
        "both signs": np.append(rng.normal(0, 3, 200), [0.0, -0.0]),
        "crowded": np.append(300 + rng.random(2000) * 1e-9, [300.1]),
        "mostly copies": np.append(np.full(1500, 300.0), [299.99, 300.01, 1e300]),
        "single": np.array([4.0]),
    }


@pytest.mark.parametrize("max_bracket_size", [20, 100_000])
def test_exact_quantiles_match_numpy_and_respect_max_bracket_size(
    spark, monkeypatch, max_bracket_size
):
    staged_dfs = []

    def stage_and_record(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(quantiles, "stage", stage_and_record)
    groups = samples()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("kelvin", NAN), ("kelvin", None), (None, 1.0), ("nothing", None)]
    input_df = make_dataframe(spark, rows, DDL)
    result_df = exact_quantiles(
        input_df, ["name"], PROBABILITIES, max_bracket_size=max_bracket_size
    )
    assert collect_sorted(result_df) == [
        (name, len(values), p, pytest.approx(np.quantile(values, p), rel=1e-15, abs=0))
        for name, values in sorted(groups.items())
        for p in PROBABILITIES
    ]
    assert staged_dfs[-1].filter(f"low < high AND size > {max_bracket_size}").isEmpty()


def test_cell_with_irregular_timestamps_is_not_collected_into_one_row(
    spark, monkeypatch
):
    monkeypatch.delattr(DailySeries, "ranked")
    means_df = spark.range(50_000).selectExpr(
        "0D AS lat",
        "0D AS lon",
        "TIMESTAMP_NTZ '2006-01-01' + id * INTERVAL 1 SECOND AS datetime",
        "sqrt(id) AS mean",
    )
    (result,) = detect_heat_waves_in_means(means_df, 0.98).thresholds().collect()
    assert (result.n, result.quant) == (
        50_000,
        np.quantile(np.sqrt(np.arange(50_000)), 0.98),
    )


def test_order_statistics_rank_infinities(spark):
    rows = [("a", value) for value in (math.inf, 1.0, -math.inf, -math.inf)]
    result_df = order_statistics(
        make_dataframe(spark, rows, DDL), ["name"], ["n - 1", "n - 2", "0L"]
    )
    assert result_df.first().picks == [math.inf, 1.0, -math.inf]


def test_running_totals_continue_across_blocks_but_not_groups(spark):
    weights = [3, 1, 4, 1, 5, 9, 2, 6]
    rows = [
        (group, position, weight)
        for group in "ab"
        for position, weight in enumerate(weights)
    ]
    df = make_dataframe(spark, rows[::-1], "name STRING, place INT, weight BIGINT")
    totals_df = with_running_totals(
        df, ["name"], F.floor(F.col("place") / 3), ["place"], ["weight"]
    )
    prefix_sums = list(accumulate(weights, initial=0))
    assert collect_sorted(totals_df) == [
        (*row, prefix_sums[row[1]], 31) for row in rows
    ]
