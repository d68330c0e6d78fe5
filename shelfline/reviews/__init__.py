"""Review text analysis and product relationships derived from reviews."""
