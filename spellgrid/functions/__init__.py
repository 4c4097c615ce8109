"""Column expressions and parameter helpers: missing values, dates, labels and ranges."""
