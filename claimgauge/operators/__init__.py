"""Reusable transformations: claim enrichment steps and aggregations shared across reports."""
