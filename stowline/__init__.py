"""Spec-driven loading, streaming and modelling of account events on Apache Spark."""

__version__ = "0.1.0"
