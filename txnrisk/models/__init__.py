"""Fraud classifiers: their training data, fitting, saving, loading and scoring."""
