"""Models that impute missing report data. Training data stays on the cluster; only small models are collected."""
