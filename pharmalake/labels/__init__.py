"""Structured Product Labeling (SPL) documents: parsed once into a nested table, then queried with Spark."""
