"""Jobs that read sources and write stores: loads, layer builds, merges and
the runnable job functions."""
