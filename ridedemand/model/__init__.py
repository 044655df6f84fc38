"""Demand models: feature engineering, MLlib training, and weights derived from predictions."""
