"""Whole jobs and reports: each takes the session and a folder of tables and returns a DataFrame."""
