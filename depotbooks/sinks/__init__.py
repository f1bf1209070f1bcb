"""Writers for published tables, scratch data, report workbooks and CSV exports."""
