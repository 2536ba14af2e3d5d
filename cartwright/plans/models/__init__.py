"""Modelling jobs: account linking, market basket analysis, segmentation and forecasting."""
