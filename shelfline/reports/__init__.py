"""Catalogue reports: categories, top products, prices and popularity."""
