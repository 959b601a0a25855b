"""Analytical models: entity resolution, costing, forecasting and classification."""
