"""Drug recalls, shortages and the products they affect."""
