"""DataFrame operators that take column names as arguments and preserve parallelism on skewed keys."""
