"""Exports: CSV, JSON Lines, workbooks."""
