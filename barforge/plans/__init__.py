"""Whole jobs: read the tables of a folder, run the operators, return a DataFrame."""
