"""DataFrame operators the jobs compose: fuzzy matching, interval expansion,
gap filling, window features, quantiles, correlations and tests."""
