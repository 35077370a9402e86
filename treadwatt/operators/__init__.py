"""DataFrame-in, DataFrame-out jobs. Operators chain with ``DataFrame.transform``."""
