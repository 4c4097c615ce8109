"""Check that jobs return complete results when shuffle output is lost during execution."""

import threading
from contextlib import contextmanager

import pytest

from spellgrid.plans import events, events_sql, extremes, extremes_sql
from spellgrid.scratch import stage
from tests.support import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_LOSSES = 3


@contextmanager
def losing_shuffle_output(spark, every=8):
    """Simulate executor loss by unregistering all map outputs up to NUM_EXECUTOR_LOSSES times."""
    jvm_sc = spark.sparkContext._jsc.sc()
    host = jvm_sc.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    loss_stage_ids = []

    def inject_failures():
        while len(loss_stage_ids) < NUM_EXECUTOR_LOSSES and not stop_event.wait(0.01):
            stage_ids = tracker.getActiveStageIds()
            if stage_ids and max(stage_ids) > max(loss_stage_ids, default=-100) + every:
                jvm_sc.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                loss_stage_ids.append(max(stage_ids))

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield loss_stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (extremes.extremes_pooled_from_config, extremes_sql.POOLED_EVENT_DAYS),
        (events.spacetime_event_clusters, events_sql.EPISODES),
    ],
    ids=["stored detection", "iterative clustering"],
)
def test_lost_shuffle_output_is_recomputed(spark, data_dir, job, sql):
    with losing_shuffle_output(spark) as loss_stage_ids:
        result_df = stage(job(spark, data_dir))
    assert loss_stage_ids
    assert_matches_sql(result_df, sql, data_dir)
