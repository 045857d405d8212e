"""Partner-feed CSV parsing: headers, quoting, quarantine reasons and line numbers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import landing
from ledgerline.schema import RECORD_COLUMNS
from ledgerline.sources.text import read_lines

HEADER = ",".join(RECORD_COLUMNS)
SWAPPED = HEADER.replace("Existing_account", "@").replace("Purpose", "Existing_account").replace("@", "Purpose")


def _line(record_id, account="A11", purpose="B43", remarks="", risk="1", extra=None):
    fields = [str(record_id), "7", account, "12", "CH1", purpose, "100", "SV1", "EM1", "2", "PS1",
              "OD1", "3", "PR1", "30", "IP1", "HS1", "1", "JB1", "1", "yes", "no", risk, remarks]
    if extra is not None:
        fields.append(extra)
    return ",".join(fields)


# Made up for the test: a small feed with deliberately malformed lines.
FILE_A = [
    "﻿" + HEADER + "\r",
    _line(1) + "\r",
    _line(2, remarks='"said ""hi"", then left"') + "\r",
    "\r",
    HEADER + "\r",
    _line(3, remarks='"unclosed') + "\r",
    _line(4, extra="x") + "\r",
    _line(5, risk="good") + "\r",
    ",".join(_line(6).split(",")[:-3]) + "\r",
    _line(1) + "\r",
]
FILE_B = [
    SWAPPED.lower() + ",Branch_code",
    _line(7, account="C02", purpose="D55", extra="BR1"),
    "",
]


def _lines(spark):
    rows = [("a.csv", i + 1, t) for i, t in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, t) for i, t in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "File_key string, Line_no long, Line string")


def test_records_and_quarantine(spark):
    lines = _lines(spark)
    recs = {(r["File_key"], r["Line_no"]): r for r in landing.read_records(lines).collect()}
    assert sorted(recs) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 10), ("b.csv", 2)]
    assert recs[("a.csv", 3)]["Remarks"] == 'said "hi", then left'
    assert recs[("a.csv", 2)]["Remarks"] is None
    b = recs[("b.csv", 2)]
    # The swapped header puts the purpose code first: values follow the header.
    assert (b["Existing_account"], b["Purpose"]) == ("D55", "C02")
    assert b["Record_id"] == 7 and b["Risk"] == 1
    bad = {(r["File_key"], r["Line_no"]): r["reason"] for r in landing.quarantine_lines(lines).collect()}
    assert bad == {("a.csv", 6): "unclosed_quote", ("a.csv", 7): "field_count",
                   ("a.csv", 8): "bad_integer", ("a.csv", 9): "field_count"}


def test_profile_accounts_for_every_line(spark):
    prof = {r["File_key"]: r for r in landing.file_profile(_lines(spark)).collect()}
    a = prof["a.csv"]
    assert (a["lines"], a["records"], a["quarantined"], a["skipped"]) == (10, 3, 4, 2)
    assert a["has_bom"] and a["crlf"] and a["distinct_records"] == 2
    b = prof["b.csv"]
    assert (b["lines"], b["records"], b["skipped"], b["has_bom"], b["crlf"]) == (3, 1, 1, False, False)


def test_header_drift(spark):
    drift = {r["File_key"]: r for r in landing.header_drift(_lines(spark)).collect()}
    assert "a.csv" not in drift
    b = drift["b.csv"]
    assert b["missing"] == [] and b["extra"] == ["Branch_code"]
    assert b["order_differs"] and b["case_differs"]


def test_read_lines_numbers_lines_across_splits(spark, workdir):
    os.makedirs(f"{workdir}/in/sub")
    texts = {f"in/sub/f{i}.csv": [f"{i}-{n}," + "y" * (n % 50) for n in range(1, 2001)] for i in range(3)}
    for key, lines in texts.items():
        with open(f"{workdir}/{key}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, workdir)
        assert got.rdd.getNumPartitions() > 3
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 6000
    for r in rows:
        assert texts[r["File_key"]][r["Line_no"] - 1] == r["Line"]


def test_read_lines_keeps_carriage_returns(spark, workdir):
    with open(f"{workdir}/x.csv", "wb") as fh:
        fh.write("﻿h1,h2\r\n1,2\r\n\r\n".encode())
    rows = sorted((r["Line_no"], r["Line"]) for r in read_lines(spark, workdir).collect())
    assert [n for n, _ in rows] == [1, 2, 3]
    assert rows[1][1] == "1,2\r" and rows[2][1] == "\r"
    recs = landing.read_records(read_lines(spark, workdir).withColumn("File_key", F.lit("x")))
    assert [r["Line_no"] for r in recs.collect()] == [2]


def _fields(text):
    """Fields of a line, read character by character; quotes may enclose any part of a field."""
    fields, quoted, skip = [""], False, False
    for char, after in zip(text, text[1:] + " "):
        if skip:
            skip = False
        elif char == '"' and quoted and after == '"':
            fields[-1] += char
            skip = True
        elif char == '"':
            quoted = not quoted
        elif char == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += char
    return fields


def _brute_force(rows):
    """Read lines one by one: records and quarantine reasons."""
    import re

    from ledgerline.schema import INTEGER_RECORD_COLUMNS

    by_file = {}
    for key, no, line in rows:
        by_file.setdefault(key, {})[no] = line
    records, bad = {}, {}
    for key, lines in by_file.items():
        head = lines[1].lstrip("﻿")
        head = head[:-1] if head.endswith("\r") else head
        names = [n.lower() for n in head.split(",")]
        pos = {c: names.index(c.lower()) for c in RECORD_COLUMNS if c.lower() in names}
        for no, raw in lines.items():
            if no == 1:
                continue
            text = raw[1:] if raw.startswith("﻿") else raw
            text = text[:-1] if text.endswith("\r") else text
            if text == "" or text == head:
                continue
            if text.count('"') % 2 == 1:
                bad[(key, no)] = "unclosed_quote"
                continue
            fields = _fields(text)
            if len(fields) != len(names):
                bad[(key, no)] = "field_count"
                continue
            values = {c: (fields[i] if fields[i] != "" else None) for c, i in pos.items()}
            if any(
                values.get(c) is not None and not re.fullmatch(r"-?[0-9]+", values[c])
                for c in INTEGER_RECORD_COLUMNS
            ):
                bad[(key, no)] = "bad_integer"
                continue
            records[(key, no)] = tuple(
                (int(values[c]) if values.get(c) is not None else None) if c in INTEGER_RECORD_COLUMNS
                else values.get(c)
                for c in RECORD_COLUMNS
            )
    return records, bad


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_parser_matches_reading_by_character(spark, data_dir, scale):
    lines = spark.read.parquet(f"{data_dir}/{scale}/landing_lines.parquet").dropDuplicates(["File_key", "Line_no"])
    rows = [tuple(r) for r in lines.select("File_key", "Line_no", "Line").collect()]
    records, bad = _brute_force(rows)
    got = {(r["File_key"], r["Line_no"]): tuple(r)[2:] for r in landing.read_records(lines).collect()}
    assert set(got) == set(records)
    for k, v in records.items():
        assert got[k] == v, k
    got_bad = {(r["File_key"], r["Line_no"]): r["reason"] for r in landing.quarantine_lines(lines).collect()}
    assert got_bad == bad


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('"a"b,c', ["ab", "c"]),
        ('ab "c,d" e,f', ["ab c,d e", "f"]),
        ('"a ""b"", c",,"",x', ['a "b", c', "", "", "x"]),
        ("", [""]),
    ],
)
def test_quotes_may_enclose_any_part_of_a_field(spark, line, fields):
    df = spark.createDataFrame([(line,)], "Line string")
    assert df.select(landing.split_fields(F.col("Line"))).first()[0] == fields


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_file_keys_are_paths_below_the_root(spark, workdir, scheme):
    folder = os.path.join(workdir, "in box", "day+1 50%")
    os.makedirs(folder)
    with open(os.path.join(folder, "a b.csv"), "w") as f:
        f.write("x\n")
    root = f"{scheme}{workdir}/in box"
    assert [r["File_key"] for r in read_lines(spark, root).collect()] == ["day+1 50%/a b.csv"]
