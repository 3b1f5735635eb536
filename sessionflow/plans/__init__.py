"""Whole jobs: queries over named tables in a data folder, and the report job."""
