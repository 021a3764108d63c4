"""Churn, segmentation and purchase models: learned alternatives to the fixed thresholds used elsewhere."""
