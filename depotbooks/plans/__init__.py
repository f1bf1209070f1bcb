"""Batch jobs that read input folders, compose the operators and publish tables."""
