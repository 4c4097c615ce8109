"""Streaming jobs that incrementally update tables as files arrive in a directory.

A correction can apply to a date decades in the past, so no watermark could safely evict state.
State is therefore kept in the tables, and each micro-batch writes only the affected keys. All
updates are idempotent, so replaying a batch after a restart creates no duplicates.
"""

from spellgrid.streaming.csv_ingest import CsvIngest
from spellgrid.streaming.deliveries import DeliveryIngest, EnsembleMeans, EventTracker
from spellgrid.streaming.exceedances import ExceedanceAlerts, MonthlyExceedance
from spellgrid.streaming.job import StreamJob
from spellgrid.streaming.job_monitor import JobMonitor

__all__ = [
    "CsvIngest",
    "DeliveryIngest",
    "EnsembleMeans",
    "EventTracker",
    "ExceedanceAlerts",
    "JobMonitor",
    "MonthlyExceedance",
    "StreamJob",
]
