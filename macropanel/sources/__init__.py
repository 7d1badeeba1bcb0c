"""Readers for the input tables, the paginated API and the country classification."""
