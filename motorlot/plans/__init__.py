"""Whole jobs: each reads the input tables below a root folder and returns a DataFrame."""
