"""Win models: scoring, training and recalibration."""
