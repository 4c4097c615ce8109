"""DataFrame operators: series, thresholds, runs, metrics and the analyses built on them."""
