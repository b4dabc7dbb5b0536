"""DataFrame-in, DataFrame-out operators of the feature pipeline."""
