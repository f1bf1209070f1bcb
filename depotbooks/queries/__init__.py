"""Predefined queries. Each takes a Spark session and the directory containing the input tables."""
