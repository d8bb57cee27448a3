"""Forecourt: a PySpark data warehouse for car marketplace listings."""

__version__ = "0.1.0"
