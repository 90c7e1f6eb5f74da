"""Readers and writers for tables, CSV exchange files, models and databases."""
