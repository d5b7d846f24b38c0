"""Spark pipelines for training and evaluating a risk classifier from raw screening data."""

__version__ = "0.1.0"
