"""DataFrame operators: cleaning, exact quantiles, metrics, trends, merges and skew-safe joins."""
