"""Forecasting, classification, clustering and anomaly detection on the filings."""
