"""Models fitted to the silver-layer time series."""
