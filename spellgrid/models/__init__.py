"""Statistical models of extremes: return levels, bias correction, regimes and persistence."""
