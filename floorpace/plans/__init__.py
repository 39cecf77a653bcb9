"""Composed jobs: read a folder of tables, run an operator chain, return a DataFrame."""
