"""Forecasting, model fitting and segmentation based on the marts."""
