"""DataFrame transformations parameterized by columns, keys and thresholds."""
