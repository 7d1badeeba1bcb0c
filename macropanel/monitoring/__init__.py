"""Operational reports on feed quality, revisions, coverage and run health."""
