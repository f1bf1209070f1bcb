"""Decodes incoming CSV files and splits them into numbered records using only Spark expressions.

Spark's CSV reader is not used because it does not expose record numbers, skips empty files and blank records,
and silently corrupts Windows-1252 text.
"""

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    startswith,
    substr,
    transform,
    translate,
    when,
)

from depotbooks.functions.periods import extract_month_from_name
from depotbooks.layout import CELL_COLUMNS, DROP_FILE_PATTERN, DROP_FILE_SUFFIX

# Chunk size for distributing a large file's records across tasks.
RECORDS_PER_CHUNK = 5_000

# Windows-1252 matches ISO-8859-1 except for bytes 0x80 to 0x9F, five of which are undefined.
_UNDEFINED_BYTES = b"\x81\x8d\x8f\x90\x9d"
_WINDOWS_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in _UNDEFINED_BYTES
)

# Only a quote at the start of a field opens a quoted section, which runs to its closing quote or the end of the file.
# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\r|\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*+)'


def is_csv(name: str = "file_name") -> Column:
    return col(name).endswith(DROP_FILE_SUFFIX)


def decode(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``encoding``, ``has_bom`` and ``body`` (UTF-8, else Windows-1252, else null)."""
    return _with_provisional_body(files_df).withColumn(
        "body", _finish_decoding(col("body"))
    )


def parse_drop_files(files_df: DataFrame) -> DataFrame:
    """Return all non-blank CSV records, including headers, without validation."""
    cell_exprs = (
        f"nullif(get(cells, {position}), '') AS {name}"
        for position, name in enumerate(CELL_COLUMNS)
    )
    return (
        _split_records(_with_provisional_body(files_df.filter(is_csv())))
        .filter("concat_ws('', cells) != ''")
        .selectExpr(
            "file_id",
            "source_row",
            "book_id",
            "file_name",
            "size(cells) AS field_count",
            *cell_exprs,
        )
    )


def as_exports(files_df: DataFrame) -> DataFrame:
    """Parse files into the sales validation input schema, screening each by name, encoding and emptiness."""
    screening_status = (
        when(~is_csv(), "ignored")
        .when(isnull("month"), "bad_name")
        .when(isnull("body"), "unknown_encoding")
        .when(col("body") == "", "empty")
    )
    screened_df = (
        _with_provisional_body(files_df)
        .withColumn(
            "month", extract_month_from_name(col("file_name"), DROP_FILE_PATTERN)
        )
        .withColumn("screening", screening_status)
        .withColumn("body", when(isnull("screening"), col("body")))
    )
    records_df = _split_records(screened_df).drop("encoding", "has_bom")
    return records_df.withColumnRenamed("file_name", "source").withColumn(
        "is_drop", lit(True)
    )


def _with_provisional_body(files_df: DataFrame) -> DataFrame:
    """Like ``decode``, but read Windows-1252 as ISO-8859-1, which is fast and sufficient to find record boundaries."""
    utf8_text = col("content").cast("string")
    latin1_text = F.decode("content", "ISO-8859-1")
    encoding = (
        when(is_valid_utf8(utf8_text), "utf-8")
        .when(latin1_text.rlike(f"[{_UNDEFINED_BYTES.decode('latin-1')}]"), "unknown")
        .otherwise("windows-1252")
    )
    body = (
        when(
            col("has_bom"),
            substr(col("content"), lit(len(BOM_UTF8) + 1)).cast("string"),
        )
        .when(col("encoding") == "utf-8", utf8_text)
        .when(col("encoding") == "windows-1252", latin1_text)
    )
    return (
        files_df.withColumn("encoding", encoding)
        .withColumn(
            "has_bom",
            (col("encoding") == "utf-8") & startswith("content", lit(BOM_UTF8)),
        )
        .withColumn("body", body)
        .drop("content")
    )


def _finish_decoding(text: Column) -> Column:
    cp1252_text = translate(
        text, _WINDOWS_BYTES.decode("latin-1"), _WINDOWS_BYTES.decode("cp1252")
    )
    return when(
        (col("encoding") == "windows-1252") & text.rlike(r"[\x80-\x9f]"), cp1252_text
    ).otherwise(text)


def _split_records(files_df: DataFrame) -> DataFrame:
    """Explode the provisional ``body`` into one row per record, with a 1-based ``source_row`` and unquoted ``cells``.

    Only record boundary detection runs per file. Blank records are kept, and a file with a null body yields
    one row with a null ``source_row``, so every file gets a validation result.
    """
    file_columns = [column for column in files_df.columns if column != "body"]
    chunks_expr = f"""transform(sequence(0, size(records) - 1, {RECORDS_PER_CHUNK}),
                           start -> slice(records, start + 1, {RECORDS_PER_CHUNK}))"""
    cells = transform(transform("records", _finish_decoding), _split_fields)
    return (
        files_df.withColumn("records", regexp_extract_all("body", lit(_RECORD)))
        .selectExpr(
            *file_columns,
            f"posexplode_outer(if(records IS NULL, NULL, {chunks_expr})) AS (chunk, records)",
        )
        .repartition("file_id", "chunk")
        .select("*", posexplode_outer(cells).alias("position", "cells"))
        .selectExpr(
            *file_columns,
            f"bigint(chunk) * {RECORDS_PER_CHUNK} + position + 1 AS source_row",
            "cells",
        )
    )


def _split_fields(record: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)
