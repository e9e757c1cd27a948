"""Regressors and location clustering, with cross-validation, grid search and stacking."""
