"""Generates small synthetic books whose low cardinality forces nulls, ties, duplicates and fingerprint collisions.

The corrupt files and malformed cells are also synthetic test data.
"""

import random
from datetime import date, timedelta

from depotbooks.layout import REGIONS, SALES_HEADER, SUMMARY_HEADER
from tests.support import (
    make_csv_bytes,
    drop,
    make_edit,
    make_line,
    make_price,
    make_rep,
    summary,
    make_workbook,
)

MONTHS = ("2023-11", "2023-12", "2024-01", "2024-03", "2024-04")
CODES = ("POT", "POT", "HOE", "A", "pot", "POT ", "", None)
NAMES = (
    "Ada",
    "Ada",
    "Bo",
    "=1+1",
    ' "Cy", \r\nD ',
    "é\r",
    "\U0001f33f",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "blank",
    "",
    None,
)
INVOICES = ("A", "B", "POT", "", None)
REP_CODES = ("S1", "S1", "S2", "S3", "s1", None)
CUSTOMERS = (
    "Fern",
    "fern",
    "Ferns",
    "Fer",
    "Fórn",
    "Fern|S1",
    "S1",
    "\U0001f33fern",
    "x",
    "",
    None,
)
QUANTITIES = (1, 1, 1, 2, 0, -3, 1200)
AMOUNTS = ("2.00", "2.00", "2.01", "0.00", "7.35", "999999.99", None)

DATE_CELLS = (
    "{}-02",
    "\t{}-09\xa0",
    "{}-02 09:00",
    "{}-02T",
    "{}-31",
    "{}-2",
    "{}",
    "2020-01-05",
    "20240402",
    "20240402 9",
    "0000-01-01",
    "0202-04-02",
    "2024-W14-2",
    "٢٠٢٤-٠٤-٠٢",
    " ",
    "",
)
QUANTITY_CELLS = (
    "3",
    "+3",
    "-0",
    " 6.0\xa0",
    "6.",
    ".5",
    ".",
    "1.2e1",
    "120E-1",
    "125e-1",
    "1e-400",
    "0e999",
    "1e400",
    "1e",
    "1.00000000000000000000000000000000000000001",
    "2147483647",
    "2147483648",
    "-2147483648",
    "2147483647.5",
    "nan",
    "inf",
    "4d",
    "0x10",
    "1_000",
    "1,200",
    "٣",
    "",
)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "pasted_lines": [
            *(row for book in range(1, 8) for row in _generate_lines(rng, book)),
            *_make_valid_book_lines(),
            *_make_invoice_gap_lines(),
        ],
        "price_rows": [
            row for book in (1, 2, 3, 4, 5, 7, 9) for row in _generate_prices(rng, book)
        ]
        + [make_price(2, "2", book=8)],
        "rep_rows": [
            row for book in (1, 2, 3, 4, 6, 7, 10) for row in _generate_reps(rng, book)
        ]
        + [make_rep(2, book=8)],
        "summary_rows": [
            row
            for book in (1, 2, 3, 4, 5, 6, 11)
            for row in _generate_summary(rng, book)
        ]
        + _make_valid_book_summary(),
        "price_edits": _generate_edits(rng),
        "sheet_rows": [
            row for book in range(1, 13) for row in _generate_sheet_rows(rng, book)
        ],
        "workbook_files": [
            (book, f"_books {book}é.xlsx", _generate_workbook(rng, book))
            for book in range(101, 117)
        ],
        "drop_files": _generate_drops(rng),
    }


def _generate_lines(rng, book):
    for month in rng.sample(MONTHS, 4):
        dates = [f"{month}-{day}" for day in ("01", "15", "28")]
        value_pools = (dates, INVOICES, CUSTOMERS, CODES, QUANTITIES, REP_CODES)
        records = [
            tuple(map(rng.choice, value_pools))
            for _ in range(rng.choice((1, 3, 12)) if book > 2 else 150)
        ]
        # Distinct lines whose concatenated values produce the same fingerprint.
        collisions = [
            (f"{month}-01", "POT", "x", None, 1, "S1"),
            (f"{month}-01", None, "x|S1", "POT", 1, None),
        ]
        records += rng.sample(collisions, 2) * (book % 2) + records[
            : rng.choice((0, 2, 25))
        ] * rng.choice((1, 2))
        row_numbers = [row for row in range(2, 400) if row % 61]
        source = f"{month}.csv" if book == 3 else None
        yield from (
            make_line(row, *record, book=book, source=source)
            for row, record in zip(row_numbers, records)
        )


def _make_invoice_gap_lines():
    """Build lines whose invoice numbers have gaps of varying sizes, in two series and with leading zeros."""
    numbers = [
        0,
        1,
        3,
        3,
        98,
        99,
        100,
        102,
        9_999,
        10_001,
        10**6 - 1,
        10**6,
        10**12 + 5,
        10**18 - 1,
        10**18,
    ]
    invoices = [
        f"{series}{number:0{width}}"
        for series, width in (("", 1), ("", 4), ("N/", 1))
        for number in numbers
    ]
    return [
        make_line(row, f"{MONTHS[row % 5]}-{row % 28 + 1:02}", invoice, book=12)
        for row, invoice in enumerate(invoices, 2)
    ]


def _random_start_date(rng):
    if rng.random() < 0.4:
        return rng.choice(
            (
                "1900-01-01",
                "1969-12-31",
                "2023-12-15",
                "2024-01-01",
                "2024-03-28",
                "9999-12-31",
            )
        )
    return (date(2023, 9, 1) + timedelta(rng.randrange(260))).isoformat()


def _generate_prices(rng, book):
    for row in range(2, 600 if book == 1 else 14):
        yield make_price(
            row,
            rng.choice(AMOUNTS),
            _random_start_date(rng),
            rng.choice(CODES),
            rng.choice(NAMES),
            book,
        )


def _generate_reps(rng, book):
    if book == 1:
        yield from (
            make_rep(20 + index, f"S{index}", region=region)
            for index, region in enumerate(REGIONS, 1)
        )
    for row in range(2, 8):
        region = rng.choice(("North", "South", "Central", "Central", "north", None))
        yield make_rep(
            row,
            rng.choice(("S1", "S2", "S3", "S4", None)),
            rng.choice(NAMES),
            region,
            book,
        )


def _generate_summary(rng, book):
    labels = (
        "Nov 2023",
        "Dec 2023",
        "Jan 2024",
        "Mar 2024",
        "Feb 2024",
        "Apr 2024 ",
        "Total",
        "",
        5,
        None,
    )
    values = (
        0,
        0,
        2,
        4.005,
        3.994,
        -2.005,
        "2",
        "blank",
        "Ada",
        "=A1",
        date(2024, 1, 1),
        None,
    )
    rows = [
        (rng.choice(labels), *rng.choices(values, k=rng.choice((0, 3, 8, 8, 10))))
        for _ in range(10)
    ]
    header = ("month", *SUMMARY_HEADER[1:]) if book == 4 else (*SUMMARY_HEADER, "Notes")
    return summary(
        *rows, (), header, book=book, top=[("Apr 2024", 1), SUMMARY_HEADER[:8], header]
    )


def _make_valid_book_lines():
    dates = ("2024-01-05", "2024-02-05", "2024-03-05")
    return [
        make_line(row, day, f"Z-{row}", qty=-1 if row == 12 else 1, book=8)
        for day in dates
        for row in range(2, 22)
    ]


def _make_valid_book_summary():
    return summary(
        ("Jan 2024", 36, 18, 20, 1.8, 36, 0, 0, "Ada"),
        ("Feb 2024", 20.004),
        ("Mar 2024", 30),
        book=8,
    )


def _generate_edits(rng):
    edits = [
        make_edit(
            edit_id,
            rng.randrange(8, 18),
            rng.choice(AMOUNTS),
            rng.choice((_random_start_date(rng), _random_start_date(rng), None)),
            rng.choice(CODES),
            rng.choice(NAMES),
            rng.randrange(3),
            rng.random() < 0.25,
            rng.choice((1, 2, 3, 6, 12)),
        )
        for edit_id in range(90)
    ]
    return rng.sample(edits, len(edits)) + edits[:10]


def _generate_records(rng, month, noise_rate):
    for _ in range(rng.choice((0, 3, 8)) if noise_rate < 0.5 else 60):
        date_template, qty = (
            rng.choice(pool) if rng.random() < noise_rate else pool[0]
            for pool in (DATE_CELLS, QUANTITY_CELLS)
        )
        customer = rng.choice(("Fern", " Fern ", 'a "b", c\r\nd', "Ló’s", ""))
        record = [
            date_template.format(month),
            rng.choice(("007", "B")),
            customer,
            "POT",
            qty,
            "S1",
            "spare",
        ]
        yield record[
            : rng.choice((0, 4, 6, 7, 7, 7) if noise_rate > 0.5 else (0, 6, 6, 7))
        ]


def _random_header(rng):
    padded_header = [f"\N{EM SPACE}{name} " for name in SALES_HEADER]
    return rng.choice(
        [SALES_HEADER] * 12
        + [padded_header, (*SALES_HEADER, "Van"), SALES_HEADER[:5], ()]
    )


def _generate_sheet_rows(rng, book):
    sources = [
        "Raw - 2024-03",
        "Raw - 2024-04",
        "2024-04.csv",
        "2024-13.csv",
        "Notes",
        "Raw - 2024-04\n",
        "April.csv",
    ]
    for source in sources if book == 1 else rng.sample(sources[:6], 3):
        records = _generate_records(
            rng, "2024-03" if "03" in source else "2024-04", 0.6 if book < 4 else 0.02
        )
        for row_number, cells in enumerate(
            [_random_header(rng), *records], 2 if book == 5 else 1
        ):
            yield book, source, row_number, [
                cell or rng.choice(("", None)) for cell in cells
            ]


def _generate_workbook(rng, book):
    tabs = {
        f"Raw - {month}": [
            SALES_HEADER,
            *_generate_records(rng, month, 0.6 if book == 101 else 0),
        ]
        for month in MONTHS[2:4]
    }
    product = ("POT", "Pot", "Pots")
    tabs["Products"] = [
        ("Code",),
        (*product, 3.185, "20230101"),
        (),
        ("POT", None, None, " 4e0 ", "2024-03-01"),
    ]
    tabs["Reps"] = [("Rep Code",), ("S1", "=Ada", "north" if book == 102 else "North")]
    tabs["Summary"] = [
        ("Sales",),
        SUMMARY_HEADER,
        ("Jan 2024", 9.57, 3, "1"),
        ("Mar 2024", "#N/A"),
    ]
    tabs |= {
        103: {
            "Products": [
                ("Code",),
                (*product, "on request", "2023-01-01"),
                ("HOE", "", "", 1e9, "soon"),
            ]
        },
        104: {"Raw - 2023-01": []},
        105: {"Summary": [("Sales",)]},
        106: {"Reps": None},
        107: {"Summary": None},
        108: {"Raw - 2024-01": None, "Raw - 2024-03": None, "Products": [], "Reps": []},
    }.get(book, {})
    content = make_workbook(
        {name: rows for name, rows in tabs.items() if rows is not None}
    )
    return {109: content[:-40], 110: b""}.get(book, content)


def _generate_drops(rng):
    def generate_csv(month, noise_rate):
        encoding = rng.choice(("utf-8", "utf-8-sig", "cp1252"))
        return make_csv_bytes(
            *_generate_records(rng, month, noise_rate),
            header=_random_header(rng),
            encoding=encoding,
        )

    files = []
    for _ in range(70):
        month = rng.choice(("2024-02", "2024-03", "2024-04", "2024-05"))
        content = generate_csv(month, rng.choice((0, 0, 0, 0.1, 0.6)))
        files.append(
            (content, f"{month}.csv", rng.randrange(3), rng.choice((2, 3, 8, 99)))
        )
    fuzz_tokens = (
        b"a",
        b'"',
        b'"',
        b'""',
        b",",
        b",",
        b"\r",
        b"\n",
        b"\r\n",
        b" ",
        b"\xc3\xa9",
        b"\x00",
        b"\xef\xbb\xbf",
    )
    files += [
        (b"".join(rng.choices(fuzz_tokens, k=rng.randrange(25))), "2024-06.csv", 0, 3)
        for _ in range(300)
    ]
    encoding_cases = (
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf\x92",
        b"\x81",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        "Date".encode("utf-16"),
    )
    files += [(payload, "2024-06.csv", 0, 3) for payload in encoding_cases]
    files += [
        (make_csv_bytes(), name, 0, 3)
        for name in ("2024-06.CSV", "2024-6.csv", ".csv", "2024-06.csv\n")
    ]
    sale = ("2024-05-02", "B", "Fern", "POT", "3", "S1")
    files += [
        (b"", "2024-05.csv", 0, 111),
        (make_csv_bytes(sale), "2024-05.csv", 0, 111),
        (b"\x81", "notes.txt", 0, 111),
        (b"", "2024-05.csv", 1, 112),
        (make_csv_bytes(sale), "2024-05.csv", 0, 112),
        (make_csv_bytes(sale), "_2024-05.csv", 0, 113),
        (make_csv_bytes(("2024-03-02", *sale[1:])), "2024-03.csv", 0, 114),
        (make_csv_bytes(), "2024-03.csv", 0, 115),
    ]
    return [drop(file_id, *file) for file_id, file in enumerate(files)]
