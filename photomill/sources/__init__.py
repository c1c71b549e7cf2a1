"""Readers and writers for tables, CSV files, image directories and saved models."""
