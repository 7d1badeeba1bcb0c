"""Reusable DataFrame transformations: cleaning, ranking, and skew-resistant joins and windows."""
