"""Parse CSV files stored in a binary `body` column, each with its own encoding, delimiter and header.

Spark's CSV source takes one dialect per scan and binds columns by position, so a bucket of mixed files would need a
scan per dialect and header. The expressions here read all of them in one pass, inside the JVM:

- Valid UTF-8 is decoded as such, with any leading byte order mark stripped. Anything else is decoded as ISO-8859-1.
- Quoting follows RFC 4180, lines end in LF or CRLF, and empty lines are skipped. A stray quote is read literally.
- The first line is the header. The delimiter is ';' if the header contains one, otherwise ','.
- Header names are trimmed of spaces and lower-cased. For duplicate names, the first occurrence is used.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit, size, transform

from snapledger.functions.columns import with_pushdown_barrier, quoted

# A line ends at a line break outside quotes, and a quote opens only at the start of a field.
_LINE_PATTERN = r'(?:[^"\r\n]++|(?<![^{delimiter}\n])(?:"[^"]*+")++|"|\r(?!\n|\z))++'
# Matches a field and its trailing delimiter. Captures the content if properly quoted, otherwise the raw field.
_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=")|(?<!")[^{delimiter}]*+)"?{delimiter}'


def describe_files(files_df: DataFrame) -> DataFrame:
    """Replace `body` with each file's `encoding`, `delimiter`, `header` and `data_rows` count."""
    return (
        _split_files(files_df)
        .withColumn("data_rows", expr("CAST(size(lines) AS BIGINT)"))
        .drop("lines")
    )


def read_rows(
    files_df: DataFrame, columns: Sequence[str], empty: Literal["null", "text"] = "null"
) -> DataFrame:
    """Return one row per CSV row: the file's other columns, `columns` matched by header name, `reason` and `line`.

    Missing columns are null, as are empty fields unless `empty` is 'text'. A row whose field count differs from the
    header's gets null values, a `reason` and its raw text in `line`. Both are null for well-formed rows.
    """
    passthrough_columns = [quoted(name) for name in files_df.columns if name != "body"]
    requested_names = lit([name.lower() for name in columns])
    column_indices = transform(
        requested_names, lambda name: array_position("header", name).cast("int") - 1
    )
    field_sql = _unescape_quotes_sql(
        "nullif(get(fields, place), '')" if empty == "null" else "get(fields, place)"
    )
    return (
        _split_files(files_df)
        .withColumns({"places": column_indices, "width": size("header")})
        # With a plain explode, the optimizer would infer a filter on `lines` that splits every file two more times.
        .selectExpr(
            *passthrough_columns,
            "delimiter",
            "places",
            "width",
            "explode_outer(lines) AS line",
        )
        .filter("line IS NOT NULL")
        .withColumn("fields", with_pushdown_barrier(expr(_split_fields_sql("line"))))
        # One loop instead of an expression per column keeps the generated code small enough for the JIT compiler.
        .selectExpr(
            "*",
            f"if(size(fields) = width, transform(places, place -> {field_sql}), NULL) AS bound",
        )
        .selectExpr(
            *passthrough_columns,
            *(
                f"get(bound, {index}) AS {quoted(name)}"
                for index, name in enumerate(columns)
            ),
            "if(bound IS NULL, concat('malformed: ', size(fields), ' fields, not ', width), NULL) AS reason",
            "if(bound IS NULL, line, NULL) AS line",
        )
    )


def _split_files(files_df: DataFrame) -> DataFrame:
    """Replace `body` with each file's `encoding`, `delimiter`, `header` and the `lines` after the header."""
    lines_sql = _delimiter_case_sql(f"regexp_extract_all(text, r'{_LINE_PATTERN}', 0)")
    header_sql = f"transform({_split_fields_sql('first_line')}, name -> lower(trim({_unescape_quotes_sql('name')})))"
    return (
        files_df.selectExpr(
            "*",
            "if(is_valid_utf8(CAST(body AS STRING)), 'UTF-8', 'ISO-8859-1') AS encoding",
        )
        .selectExpr(
            "* EXCEPT (body)",
            """CASE WHEN encoding != 'UTF-8' THEN decode(body, 'ISO-8859-1')
                    WHEN startswith(body, X'EFBBBF') THEN CAST(substring(body, 4) AS STRING)
                    ELSE CAST(body AS STRING) END AS text""",
        )
        .selectExpr(
            "*",
            f"regexp_extract(text, r'{_LINE_PATTERN.format(delimiter=',;')}', 0) AS first_line",
        )
        .selectExpr("*", "if(contains(first_line, ';'), ';', ',') AS delimiter")
        .selectExpr(
            "* EXCEPT (text, first_line)",
            f"if(first_line = '', array(), {header_sql}) AS header",
            f"slice({lines_sql}, 2, {2**31 - 2}) AS lines",
        )
    )


def _split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into fields, stripping outer quotes. Most lines have none and need only a split."""
    return _delimiter_case_sql(f"""
        if(contains({line}, '"'),
           regexp_extract_all(concat({line}, '{{delimiter}}'), r'{_FIELD_PATTERN}', 1),
           split({line}, '{{delimiter}}'))""")


def _unescape_quotes_sql(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def _delimiter_case_sql(template: str) -> str:
    """Return SQL with one branch per delimiter, so each regex is a constant and is compiled only once per task."""
    return f"if(delimiter = ';', {template.format(delimiter=';')}, {template.format(delimiter=',')})"
