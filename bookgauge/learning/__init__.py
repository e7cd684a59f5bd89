"""Models for imputation, customer segmentation, cash flow forecasting and anomaly detection."""
