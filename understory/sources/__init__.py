"""Readers and writers for input tables, delimited text, attribute metadata and saved models."""
