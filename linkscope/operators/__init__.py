"""DataFrame-to-DataFrame operators: featurizing, DNS enrichment, profiling,
sampling, oversampling, metrics and skew-safe joins."""
