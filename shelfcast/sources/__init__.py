"""Readers and writers for typed tables, raw CSV files, feature tables, forecasts and incrementally merged tables."""
