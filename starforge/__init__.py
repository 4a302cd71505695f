"""Starforge builds a star-schema warehouse from manually maintained academic records with Spark."""

__version__ = "0.1.0"
