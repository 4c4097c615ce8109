"""Detect and measure heat waves and other spells in daily gridded climate data with Spark."""

import sys

from pyspark import cloudpickle

from spellgrid.config import Mode, RunConfig, Sweep
from spellgrid.functions.dates import Period, Step
from spellgrid.operators.detection import Detection, detect
from spellgrid.operators.observations import Binding
from spellgrid.operators.series import DailySeries
from spellgrid.operators.thresholds import (
    Absolute,
    ApproximatePercentile,
    Baseline,
    Given,
    Percentile,
    PooledPercentile,
)
from spellgrid.runner import run
from spellgrid.sources.warehouse import Warehouse

__all__ = [
    "Absolute",
    "ApproximatePercentile",
    "Baseline",
    "Binding",
    "DailySeries",
    "Detection",
    "Given",
    "Mode",
    "Percentile",
    "Period",
    "PooledPercentile",
    "RunConfig",
    "Step",
    "Sweep",
    "Warehouse",
    "detect",
    "run",
]

# Serialise the few Python functions that run in tasks by value, so this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
