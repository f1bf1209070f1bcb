"""Expressions for spreadsheet cells, money and reporting periods."""
