"""Reusable DataFrame operators: deduplication, upsert, quality rules, clustering, modelling."""
