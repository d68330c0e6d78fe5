"""Models trained on the catalogue and evaluated on held-out data."""
