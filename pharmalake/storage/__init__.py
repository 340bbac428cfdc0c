"""Storage for warehouse tables, CSV exports and shared scratch space."""
