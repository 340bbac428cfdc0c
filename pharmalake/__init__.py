"""Spark jobs that load public medication data and build analysis-ready marts from it."""
