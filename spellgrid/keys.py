"""Key columns and variable names shared across the library's tables."""

CELL = ("lat", "lon")
SERIES = ("member_id", *CELL)

# Sentinel member ID for a run that is not part of an ensemble.
NO_MEMBER = 0

# Key columns of a wide table; every other column holds one model's values.
WIDE_KEYS = (*CELL, "time")

# Daily maximum temperature in kelvin, and precipitation in metres per second.
TEMPERATURE = "trefhtmx"
PRECIPITATION = "prect"
VARIABLES = (TEMPERATURE, PRECIPITATION)

# Spacing of the model grid in degrees.
GRID_STEP = 0.125
