"""Audited loads of landed CSV files. All files and records here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerline.plans.landed_files import read_files
from ledgerline.schema import RECORD_COLUMNS

HEADER = ",".join(RECORD_COLUMNS)


def line(number, purpose="B43", remarks=""):
    values = {"Record_id": number, "Existing_account": "A11", "Purpose": purpose, "Credit_amount": "12.5"}
    values |= {"Property": "P1", "Personal_status": "S1", "Installment_plans": "I1", "Remarks": remarks}
    return ",".join(str(values.get(name, "")) for name in RECORD_COLUMNS)


def deliveries(spark, *files):
    rows = [(path, dt.datetime(2024, 1, 1, hour), number, content.encode()) for number, (path, hour, content) in enumerate(files)]
    return spark.createDataFrame(rows, "Path string, Delivered_at timestamp, Delivery_id long, Content binary")


FIRST = ("in/20240102/a.csv", 1, f"﻿{HEADER}\r\n{line(1)}\r\n\r\n{line(2, 'NULL')}\r\n{line(3)},x\r\n{line(4)}")
OTHERS = [("in/20240101/b é.csv", 1, f"{HEADER}\n{line(5, remarks='"a, ""b"""')}\n{HEADER}\n"), ("in/20240103/c.csv", 1, "")]


def counts(entries):
    return {r["loaddate"][:2]: tuple(r)[:1] + tuple(r)[2:] for r in entries.collect()}


def test_files_of_a_folder(spark, workdir):
    import os

    os.makedirs(f"{workdir}/landed/20240102")
    with open(f"{workdir}/landed/20240102/a b.csv", "wb") as file:
        file.write(FIRST[2].encode())
    found = read_files(spark, f"{workdir}/landed").collect()
    assert [(r["Path"], bytes(r["Content"])) for r in found] == [("landed/20240102/a b.csv", FIRST[2].encode())]
