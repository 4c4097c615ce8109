"""Jobs that fit statistical models to the climate data."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellgrid.functions.dates import Period
from spellgrid.keys import CELL, SERIES, TEMPERATURE
from spellgrid.models import persistence
from spellgrid.models.gumbel import fit_gumbel, return_level
from spellgrid.models.quantile_mapping import mapped_distribution, snap_to_grid
from spellgrid.models.regimes import fit_regimes, regime_centres
from spellgrid.operators.observations import select_valid_values
from spellgrid.operators.quantiles import exact_quantiles
from spellgrid.operators.thresholds import Baseline
from spellgrid.plans.common import (
    BASE_PERIOD,
    MIN_DAYS_PER_YEAR,
    DEFAULT_PROBABILITY,
    read_temperature_series,
)
from spellgrid.scratch import keeps_only_result, stage
from spellgrid.sizing import small_tasks
from spellgrid.sources.inputs import read_table
from spellgrid.sources.layout import Layout
from spellgrid.sources.warehouse import Warehouse

REGIME_FEATURES = {"p02": 0.02, "p50": 0.5, "p98": 0.98}

REGIME_CENTRES = Layout(
    "The mean point of each temperature regime",
    {
        "regime": ("INT", "Label of the regime"),
        **{
            name: ("DOUBLE", f"Mean {p} quantile in kelvin")
            for name, p in REGIME_FEATURES.items()
        },
    },
)
FORECAST_SCORES = Layout(
    "Mean squared errors of the persistence forecast on the held-out runs",
    {
        "training_runs": ("BIGINT", "Runs that the model learned from"),
        "test_runs": ("BIGINT", "Runs that it predicted"),
        "model_error": ("DOUBLE", "Error of the model"),
        "constant_error": ("DOUBLE", "Error of always predicting the training share"),
    },
)

_SITE = ("latitude", "longitude")


def return_levels(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (20, 100),
    min_maxima: int = 10,
) -> DataFrame:
    """Estimate return levels per cell from a Gumbel fit to the annual maxima of all members."""
    annual_maxima = (
        read_temperature_series(spark, data_dir)
        .days()
        .groupBy(*SERIES, F.year("day"))
        .agg(F.count("*").alias("days"), F.max("value").alias("value"))
        .filter(F.col("days") >= MIN_DAYS_PER_YEAR)
    )
    fits = fit_gumbel(annual_maxima, CELL, min_maxima)
    return fits.withColumns(
        {f"level_{period}": return_level(period) for period in years}
    )


@keeps_only_result
def site_bias_correction(
    spark: SparkSession,
    data_dir: str,
    training: Period = BASE_PERIOD,
    hot_level: float = 35.0,
) -> DataFrame:
    """Estimate each site's future mean (Celsius) and hot-day fraction from its model grid cell.

    The model-to-site quantile mapping is fitted on ``training`` and applied to all later years.
    """
    readings = (
        read_table(spark, data_dir, "site_readings")
        .filter(training.contains(F.col("timelist")))
        .dropna(subset=[*_SITE, "temp_c"])
        .select(
            *_SITE,
            *[
                snap_to_grid(F.col(coord)).alias(axis)
                for coord, axis in zip(_SITE, CELL)
            ],
            F.col("temp_c").alias("value"),
        )
    )
    observations = read_table(spark, data_dir, "observations")
    model_values = (
        select_valid_values(observations, [TEMPERATURE], (*CELL, "time"))
        .withColumn("is_future", Period(training.last_year + 1).contains(F.col("time")))
        .filter(training.contains(F.col("time")) | F.col("is_future"))
    )
    weight, value = F.col("mapped"), F.col("value")
    return (
        mapped_distribution(readings, _SITE, model_values)
        .filter(weight > 0)
        .groupBy(*_SITE, *CELL)
        .agg(
            F.sum(weight).alias("future_values"),
            (F.sum(weight * value) / F.sum(weight)).alias("mean_temp_c"),
            (F.sum(weight * (value >= hot_level).cast("int")) / F.sum(weight)).alias(
                "hot_share"
            ),
        )
    )


def cell_regime_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    regimes: int = 4,
) -> DataFrame:
    """Cluster cells by their 2nd, 50th and 98th temperature percentiles and write the centroids."""
    warehouse = warehouse or Warehouse.fresh(spark)
    values = select_valid_values(
        read_table(spark, data_dir, "observations"), [TEMPERATURE], CELL
    )
    quantiles = exact_quantiles(values, CELL, list(REGIME_FEATURES.values()))
    pivot_exprs = [
        F.max(F.when(F.col("probability") == probability, F.col("quant"))).alias(name)
        for name, probability in REGIME_FEATURES.items()
    ]
    features = list(REGIME_FEATURES)
    labelled = fit_regimes(
        stage(quantiles.groupBy(*CELL).agg(*pivot_exprs)), features, regimes
    )
    warehouse.table("regime_centres", REGIME_CENTRES).replace(
        regime_centres(labelled, features)
    )
    return labelled


def event_persistence_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    probability: float = DEFAULT_PROBABILITY,
    first_test_year: int = 2055,
    output: str | None = None,
) -> DataFrame:
    """Predict which hot-day runs become heat waves, training on runs before ``first_test_year``.

    Saves the model to ``output`` and writes the Brier scores to ``forecast_scores``.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    output = warehouse.new_output(output, "persistence_model")
    threshold = Baseline(
        read_table(spark, data_dir, "baseline_thresholds"), probability
    )
    series = threshold.attach(read_temperature_series(spark, data_dir))
    with small_tasks(series.weeks):
        runs = stage(
            persistence.build_run_features(series).drop("event_kind", "probability")
        )
    cutoff = datetime.date(first_test_year, 1, 1)
    test_runs = runs.filter(F.col("start_day") >= cutoff)
    train_runs = runs.filter(F.col("start_day") < cutoff)
    train_count, event_count = train_runs.agg(
        F.count("*"), F.count_if("became_event")
    ).first()
    if train_count:
        base_rate = event_count / train_count
        model = persistence.train(train_runs)
        model.save(output)
        forecast = persistence.predict(model, test_runs)
    else:
        base_rate = 0.5
        forecast = test_runs.withColumn("probability", F.lit(base_rate))
    scores = forecast.agg(
        F.lit(train_count).alias("training_runs"),
        F.count("*").alias("test_runs"),
        persistence.brier_score(F.col("probability")).alias("model_error"),
        persistence.brier_score(F.lit(base_rate)).alias("constant_error"),
    )
    warehouse.table("forecast_scores", FORECAST_SCORES).replace(scores)
    return forecast.drop("signals")
