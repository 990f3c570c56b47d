"""Statistical models of the request log, fitted on sums or histograms rather than raw rows."""
