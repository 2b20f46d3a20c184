"""Readers: the raw tables, the CSV dump, file listings, the review topic and the live feed."""
