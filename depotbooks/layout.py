"""Layout constants for depot workbooks, their monthly exports and the generated report."""

# Header rows for a sales export, the Summary tab and the report's Checks tab.
SALES_HEADER = ("Date", "Invoice #", "Customer", "Product Code", "Qty", "Rep Code")
SUMMARY_HEADER = (
    "Month",
    "Revenue",
    "Units",
    "Invoices",
    "Avg Invoice",
    "North",
    "South",
    "Central",
    "Top Rep",
)
CHECKS_HEADER = ("Month", "Status", "Revenue before", "Revenue now", "Change", "Why")

# Leading key columns of a multi-book export. The YYYY-MM column is named Period because Month holds the display label.
EXPORT_KEY_HEADER = ("Book", "Period")

# The sales regions that have a column in the Summary.
REGIONS = ("North", "South", "Central")

# Fixed tab names, and patterns that capture the month from a sales tab or drop file name.
SUMMARY_TAB = "Summary"
PRODUCTS_TAB = "Products"
REPS_TAB = "Reps"
CHECKS_TAB = "Checks"
SALES_TAB_PATTERN = r"Raw - ([0-9]{4}-[0-9]{2})"
DROP_FILE_PATTERN = r"([0-9]{4}-[0-9]{2})\.csv"
DROP_FILE_SUFFIX = ".csv"

# Maps each Summary header after Month to its column name in the monthly summary.
MEASURES = {header: header.lower().replace(" ", "_") for header in SUMMARY_HEADER[1:]}
REGION_COLUMNS = {region: MEASURES[region] for region in REGIONS}
COUNT_COLUMNS = ("units", "invoices")
MONEY_COLUMNS = ("revenue", "avg_invoice", *REGION_COLUMNS.values())

BOOK_MONTH_KEY = ("book_id", "month")
LINE_VALUE_COLUMNS = (
    "sale_date",
    "invoice",
    "customer",
    "product_code",
    "qty",
    "rep_code",
)
LINE_COLUMNS = (*BOOK_MONTH_KEY, "source", "source_row", *LINE_VALUE_COLUMNS)
SUMMARY_COLUMNS = (*BOOK_MONTH_KEY, "month_label", *MEASURES.values())
CELL_COLUMNS = tuple(f"cell_{letter}" for letter in "abcdef")
PRICE_COLUMNS = (
    "book_id",
    "code",
    "name",
    "category",
    "unit_price",
    "effective_from",
    "source_row",
)
