"""Data quality rules, reporting, column profiling and learned range limits."""
