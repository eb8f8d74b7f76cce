"""Readers for the input feeds, and storage for results and intermediate data."""
