"""Prediction, forecasting and clustering models trained on the marts with Spark ML."""
