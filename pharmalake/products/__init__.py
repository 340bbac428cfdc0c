"""Data marts for drug products and the substances they contain."""
