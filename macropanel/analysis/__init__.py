"""Analytical queries over the stored panel."""
