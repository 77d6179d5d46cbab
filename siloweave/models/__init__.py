"""Scoring, segmentation and forecasting models trained on activity data."""
