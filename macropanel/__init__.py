"""Spark jobs that load, rank, audit and analyse yearly economic indicators per country."""

__version__ = "0.1.0"
