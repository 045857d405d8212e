"""Parsing partner-feed CSV files given as lines: ``File_key, Line_no, Line``.

Each file is read by its own header: line 1 names the columns, matched to
the record columns case-insensitively in the file's order; unknown names are
ignored. Blank lines and repeats of the header are skipped. A line is set
aside (quarantined) for an unclosed quote, a field count other than the
header's, or an integer field that is neither empty nor an optional minus and
digits. Everything else becomes a typed record.

Fields are split by a regular expression that honours double quotes, so all
parsing runs in the JVM. Lines meet their file's header through one join on
the file key; a file with very many lines is handled by adaptive execution
(broadcast of the small header side, or splitting of the skewed partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import INTEGER_PATTERN
from ..schema import INTEGER_RECORD_COLUMNS, RECORD_COLUMNS, RECORD_FIELDS

# One field after a separating comma: any text in which commas stand only between
# quotes. Possessive quantifiers keep matching linear on long quoted texts.
FIELD_PATTERN = r',([^,"]*+(?:"[^"]*+"[^,"]*+)*+)'
# A quoted part of a field; "" within it is an escaped quote.
QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'


def clean_line(column: str = "Line") -> Column:
    """A line without a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(F.col(column), "\\A\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """CSV fields of a line: commas outside quotes split, quotes removed, ``""`` → ``"``.

    Quotes may enclose a whole field or any part of it.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw, lambda f: F.regexp_replace(F.regexp_replace(f, QUOTED_PATTERN, "$1"), '""', '"')
    )


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def header_positions(df: DataFrame) -> DataFrame:
    """Add the number of names in ``_header`` and each record column's position.

    Positions are 1-based within the header and 0 when the column is absent.
    """
    names = F.transform(F.split("_header", ","), lambda n: F.lower(n))
    positions = {f"_pos_{c}": F.array_position(names, c.lower()).cast("int") for c in RECORD_COLUMNS}
    return df.withColumns({"_n_fields": F.size(F.split("_header", ",")), **positions})


def headers(lines: DataFrame) -> DataFrame:
    """Per file: its cleaned header, the number of names, and each record column's position."""
    head = lines.where(F.col("Line_no") == 1).select("File_key", clean_line().alias("_header"))
    return header_positions(head)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with its outcome and parsed fields.

    ``_outcome`` is ``skipped``, ``quarantined`` or ``record``; ``reason``
    names the first quarantine rule that applies: ``unclosed_quote``,
    ``field_count`` or ``bad_integer``.
    """
    return classify_body(lines.where(F.col("Line_no") > 1).join(headers(lines), "File_key"))


def classify_body(lines: DataFrame) -> DataFrame:
    """As :func:`classify_lines`, for lines after the header that carry its positions."""
    classified = lines.withColumn("_clean", clean_line()).withColumn("_fields", split_fields(F.col("_clean")))

    def field(c: str) -> Column:
        pos = F.col(f"_pos_{c}")
        return F.when(pos > 0, F.get(F.col("_fields"), pos - 1))

    bad_int = None
    for c in INTEGER_RECORD_COLUMNS:
        v = field(c)
        cond = F.coalesce((v != "") & ~v.rlike(INTEGER_PATTERN), F.lit(False))
        bad_int = cond if bad_int is None else (bad_int | cond)

    skipped = (F.col("_clean") == "") | (F.col("_clean") == F.col("_header"))
    reason = (
        F.when(quote_count(F.col("_clean")) % 2 == 1, "unclosed_quote")
        .when(F.size("_fields") != F.col("_n_fields"), "field_count")
        .when(bad_int, "bad_integer")
    )
    classified = classified.withColumn("reason", F.when(~skipped, reason))
    outcome = (
        F.when(skipped, "skipped").when(F.col("reason").isNotNull(), "quarantined").otherwise("record")
    )
    typed = {}
    for name, dtype in RECORD_FIELDS:
        v = F.nullif(field(name), F.lit(""))
        typed[name] = v.try_cast(dtype) if name in INTEGER_RECORD_COLUMNS else v
    return classified.withColumn("_outcome", outcome).withColumns(
        {f"_v_{k}": v for k, v in typed.items()}
    )


def records_of(classified: DataFrame) -> DataFrame:
    """The typed records among classified lines: ``File_key, Line_no`` and the record columns."""
    return classified.where(F.col("_outcome") == "record").select(
        "File_key", "Line_no", *[F.col(f"_v_{c}").alias(c) for c in RECORD_COLUMNS]
    )


def quarantined_of(classified: DataFrame) -> DataFrame:
    """The malformed lines among classified lines, with the reason each was set aside."""
    return classified.where(F.col("_outcome") == "quarantined").select(
        "File_key", "Line_no", "Line", "reason"
    )


def read_records(lines: DataFrame) -> DataFrame:
    """Typed records of the lines."""
    return records_of(classify_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with the reason each was set aside."""
    return quarantined_of(classify_lines(lines))


def file_profile(lines: DataFrame) -> DataFrame:
    """Per file: line counts by outcome, byte-order mark, line ending, distinct records."""
    classified = classify_lines(lines)
    per_file = classified.groupBy("File_key").agg(
        F.count_if(F.col("_outcome") == "record").alias("records"),
        F.count_if(F.col("_outcome") == "quarantined").alias("quarantined"),
        F.count_if(F.col("_outcome") == "skipped").alias("skipped"),
        F.count_distinct(F.when(F.col("_outcome") == "record", F.col("_v_Record_id"))).alias(
            "distinct_records"
        ),
    )
    totals = lines.groupBy("File_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("Line_no") == 1, F.col("Line").startswith("\ufeff"))).alias("has_bom"),
        F.max(F.when(F.col("Line_no") == 1, F.col("Line").endswith("\r"))).alias("crlf"),
    )
    joined = totals.join(per_file, "File_key", "left")
    return joined.select(
        "File_key",
        "lines",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "quarantined", "skipped")],
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
    )


def header_drift(lines: DataFrame, expected=RECORD_COLUMNS) -> DataFrame:
    """Files whose header differs from ``expected`` in names, order or case."""
    exp = F.array(*[F.lit(c) for c in expected])
    exp_lower = F.array(*[F.lit(c.lower()) for c in expected])
    head = lines.where(F.col("Line_no") == 1).select(
        "File_key", F.split(clean_line(), ",").alias("names")
    )
    names = F.col("names")
    present = F.filter(names, lambda n: F.array_contains(exp_lower, F.lower(n)))
    positions = F.transform(present, lambda n: F.array_position(exp_lower, F.lower(n)))
    out = head.select(
        "File_key",
        F.array_sort(
            F.filter(exp, lambda e: ~F.exists(names, lambda n: F.lower(n) == F.lower(e)))
        ).alias("missing"),
        F.array_sort(F.filter(names, lambda n: ~F.array_contains(exp_lower, F.lower(n)))).alias(
            "extra"
        ),
        (positions != F.array_sort(positions)).alias("order_differs"),
        F.exists(
            names, lambda n: F.array_contains(exp_lower, F.lower(n)) & ~F.array_contains(exp, n)
        ).alias("case_differs"),
    )
    differs = (
        (F.size("missing") > 0)
        | (F.size("extra") > 0)
        | F.col("order_differs")
        | F.col("case_differs")
    )
    return out.where(differs)
