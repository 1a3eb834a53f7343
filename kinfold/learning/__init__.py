"""Model training: cross-validation with data scans shared across fits, and standalone MLlib fits."""
