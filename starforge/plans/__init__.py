"""Warehouse pipeline stages: extract, clean, transform and load."""
