"""Drug pricing: pharmacy acquisition price history, retail prices and Medicare payment limits."""
