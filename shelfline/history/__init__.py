"""Catalogue history: weekly snapshots, price history and current state."""
