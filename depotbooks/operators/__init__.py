"""DataFrame transformations: validation, models, data quality checks, reconciliation and diagnostics."""
