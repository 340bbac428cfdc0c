"""Readers that load landed tables, files, archives and documents into DataFrames."""
