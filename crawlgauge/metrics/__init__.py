"""Monthly histograms and timeseries of page, request and visitor metrics, for every lens."""
