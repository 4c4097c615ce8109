"""Check that each job with an equivalent SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spellgrid.plans import (
    archive,
    archive_sql,
    baselines,
    baselines_sql,
    change,
    change_sql,
    compound,
    compound_sql,
    ensembles,
    ensembles_sql,
    events,
    events_sql,
    extremes,
    extremes_sql,
    indices,
    indices_sql,
    job_log,
    job_log_sql,
    result_tables,
    result_tables_sql,
    statistics,
    statistics_sql,
    sweeps,
    sweeps_sql,
    thresholds,
    thresholds_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    extremes.extremes_single_member: extremes_sql.SINGLE_MEMBER_EVENT_DAYS,
    extremes.extremes_all_members: extremes_sql.ALL_MEMBER_EVENT_DAYS,
    extremes.extremes_pooled_from_config: extremes_sql.POOLED_EVENT_DAYS,
    extremes.extremes_absolute_threshold: extremes_sql.FIXED_LEVEL_EVENT_DAYS,
    extremes.extremes_heavy_precipitation: extremes_sql.HEAVY_PRECIPITATION_DAYS,
    extremes.cold_spells: extremes_sql.COLD_SPELL_DAYS,
    extremes.extremes_by_season: extremes_sql.SEASONAL_EVENT_DAYS,
    extremes.extremes_custom_table: extremes_sql.SITE_EVENT_DAYS,
    baselines.extremes_vs_baseline: baselines_sql.DAYS_ABOVE_STORED_BASELINE,
    baselines.baseline_build_and_apply: baselines_sql.DAYS_ABOVE_OWN_BASELINE,
    baselines.build_baseline: baselines_sql.BASE_PERIOD_THRESHOLDS,
    baselines.baseline_upsert: baselines_sql.MERGED_THRESHOLDS,
    baselines.baseline_coverage_audit: baselines_sql.BASELINE_COVERAGE,
    sweeps.parameter_sweep: sweeps_sql.SWEPT_EVENT_DAYS,
    sweeps.absolute_threshold_sweep: sweeps_sql.METRICS_PER_LEVEL,
    sweeps.baseline_sweep: sweeps_sql.METRICS_PER_BASELINE_PERCENTILE,
    result_tables.result_table_lifecycle: result_tables_sql.STORED_ROWS_PER_STAGE,
    result_tables.result_table_audit: result_tables_sql.AUDITED_PARTITIONS,
    result_tables.result_preview_export: result_tables_sql.FIRST_EVENT_DAYS,
    ensembles.ensemble_mean: ensembles_sql.ROW_MEANS,
    ensembles.ensemble_heat_waves: ensembles_sql.MEAN_HEAT_WAVE_DAYS,
    ensembles.heat_waves_given_thresholds: ensembles_sql.DAYS_ABOVE_GIVEN_THRESHOLDS,
    ensembles.annual_cell_metrics: ensembles_sql.ANNUAL_CELL_METRICS,
    ensembles.metrics_report: ensembles_sql.METRICS_REPORT,
    ensembles.per_model_metrics: ensembles_sql.METRICS_PER_MODEL,
    ensembles.save_thresholds: ensembles_sql.MEAN_THRESHOLDS,
    ensembles.model_quantiles: ensembles_sql.QUANTILES_PER_MODEL,
    ensembles.ensemble_mean_long: ensembles_sql.DAILY_MEMBER_SPREAD,
    ensembles.long_to_wide_export: ensembles_sql.MEMBERS_AS_COLUMNS,
    events.exceedance_days: events_sql.NUMBERED_EXCEEDANCES,
    events.event_catalog: events_sql.EVENT_CATALOG,
    events.series_metrics: events_sql.SERIES_METRICS,
    events.extremes_noleap_calendar: events_sql.NOLEAP_EVENTS,
    events.extremes_calendar_day_threshold: events_sql.WARM_SPELLS,
    events.duration_sensitivity: events_sql.EVENTS_PER_MINIMUM_DURATION,
    events.top_events_per_cell: events_sql.WORST_EVENTS,
    events.daily_event_extent: events_sql.DAILY_EXTENT,
    events.spacetime_event_clusters: events_sql.EPISODES,
    compound.compound_heat_then_rain: compound_sql.HEAT_THEN_RAIN,
    compound.compound_hot_dry: compound_sql.HOT_DRY_METRICS,
    change.yearly_event_metrics: change_sql.YEARLY_METRICS,
    change.event_day_trend: change_sql.EVENT_DAY_TREND,
    change.period_change: change_sql.METRICS_PER_PERIOD,
    change.threshold_shift: change_sql.THRESHOLD_SHIFT,
    change.ensemble_metric_spread: change_sql.MEMBER_RATE_SPREAD,
    indices.precipitation_indices: indices_sql.PRECIPITATION_INDICES,
    indices.dry_spells: indices_sql.DRY_SPELLS,
    indices.heat_wave_season: indices_sql.HEAT_WAVE_SEASONS,
    thresholds.flag_exceedance: thresholds_sql.FLAGGED_OBSERVATIONS,
    thresholds.calibrate_threshold: thresholds_sql.CALIBRATED_THRESHOLDS,
    archive.observation_quality_report: archive_sql.SERIES_QUALITY,
    archive.series_gaps: archive_sql.SERIES_GAPS,
    archive.daily_observation_table: archive_sql.DAILY_MEANS,
    archive.observations_upsert: archive_sql.MERGED_ARCHIVE,
    archive.incremental_event_refresh: archive_sql.REFRESHED_EVENTS,
    statistics.return_levels: statistics_sql.GUMBEL_RETURN_LEVELS,
    statistics.site_bias_correction: statistics_sql.MAPPED_SITE_STATISTICS,
    job_log.job_status_counts: job_log_sql.STATUS_COUNTS,
    job_log.job_durations: job_log_sql.RUN_TIMES,
    job_log.job_batch_summary: job_log_sql.BATCH_SUMMARY,
    job_log.job_duration_histogram: job_log_sql.RUN_TIME_HISTOGRAM,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs concurrently, since query planning dominates on small tables."""

    def compare_with_sql(job):
        return assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    tests = [item for item in request.session.items if item.module is request.module]
    jobs = [test.callspec.params["job"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare_with_sql, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, comparisons):
    assert comparisons[job].result() > 0
