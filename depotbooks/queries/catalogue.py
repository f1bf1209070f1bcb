"""Registry of predefined queries by name, used by the CLI."""

from inspect import getmembers, isfunction

from depotbooks.queries import (
    ingest,
    models,
    quality,
    reconciliation,
    reports,
    suggestions,
    updates,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        models,
        quality,
        reconciliation,
        suggestions,
        reports,
        updates,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
