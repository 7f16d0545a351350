"""Forecasting, scoring and segmentation models trained on the order history."""
