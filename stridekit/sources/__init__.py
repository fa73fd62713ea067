"""Readers and writers: normalised tables, export CSV files, API JSON pages."""
