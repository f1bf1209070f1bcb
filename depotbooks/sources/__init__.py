"""Readers for Parquet tables, workbooks, CSV drops and their landing directories."""
