"""Bands with rising rates against the closed form of the least-squares fit."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.bands import rising_bands
from ledgerline.operators.cleanse import cleanse_credit
from ledgerline.plans.history import record_history
from ledgerline.plans.reports import risk_bands


def plain_bands(rows: list[tuple[float, bool]]) -> list[tuple]:
    """Each value's rate is the greatest, over starts up to it, of the least mean up to an end from it on."""
    values = sorted({value for value, _ in rows})
    n = [sum(v == value for v, _ in rows) for value in values]
    bad = [sum(v == value and b for v, b in rows) for value in values]
    sums = [(sum(n[:i]), sum(bad[:i])) for i in range(len(values) + 1)]

    def mean(a: int, b: int) -> Fraction:
        return Fraction(sums[b][1] - sums[a][1], sums[b][0] - sums[a][0])

    ends = range(len(values))
    rates = [max(min(mean(a, b + 1) for b in ends[i:]) for a in range(i + 1)) for i in ends]
    found: list[list] = []
    for i, rate in enumerate(rates):
        if i and rate == rates[i - 1]:
            found[-1][1:] = [values[i], found[-1][2] + n[i], found[-1][3] + bad[i]]
        else:
            found.append([values[i], values[i], n[i], bad[i]])
    return [(i + 1, *band) for i, band in enumerate(found)]


@pytest.mark.parametrize("seed", range(3))
def test_bands_equal_the_closed_form(spark, seed):
    rows = [(float((i * i * (seed + 7)) % 41), (i * 31 + i // 5 * seed) % 97 < 20 + (i * i * (seed + 7)) % 41) for i in range(300)]
    df = spark.createDataFrame([*rows, (None, True), (3.0, None)], "value float, bad boolean").repartition(5)
    assert [tuple(r) for r in rising_bands(df, "value", "bad").collect()] == plain_bands(rows)
    assert rising_bands(df.where("false"), "value", "bad").count() == 0


def test_bands_of_current_records(spark, data_dir):
    current = cleanse_credit(record_history(spark, f"{data_dir}/odd").where("valid_to is null"))
    rows = current.where(F.col("Risk").isin(1, 2) & F.col("Credit_amount").isNotNull()).select("Credit_amount", F.col("Risk") == 2)
    rows = [tuple(r) for r in rows.collect()]
    values = sorted({r[0] for r in rows})[:60]  # the closed form takes too long for all
    found = risk_bands(spark, f"{data_dir}/odd").orderBy("band").collect()
    assert sum(r["records"] for r in found) == len(rows) and sum(r["bad_records"] for r in found) == sum(r[1] for r in rows)
    for band, after in zip(found, found[1:], strict=False):
        assert band["bad_rate"] < after["bad_rate"] and band["amount_to"] < after["amount_from"]
    few = spark.createDataFrame([r for r in rows if r[0] in values], "value float, bad boolean")
    assert [tuple(r) for r in rising_bands(few, "value", "bad").collect()] == plain_bands([tuple(r) for r in few.collect()])
