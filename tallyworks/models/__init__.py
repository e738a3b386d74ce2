"""Model training, validation and selection on Spark."""
