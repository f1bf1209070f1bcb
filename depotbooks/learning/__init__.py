"""Lightweight statistical models, fitted by aggregation, that help users validate and correct a book."""
