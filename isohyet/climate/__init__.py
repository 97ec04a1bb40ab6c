"""Climate products and plausibility checks computed from the silver time series."""
