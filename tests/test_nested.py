"""Nested records as flat tables, and rebuilt from them."""

from __future__ import annotations

from ledgerline.operators.nested import flat_tables, nested_records

SCHEMA = """id long, name string, place struct<town: string, at: struct<x: double, y: double>>,
    visits array<struct<day: string, codes: array<struct<name: string, value: string>>, marks: array<array<int>>>>,
    place_town string, tags map<string, array<long>>"""
ROWS = [
    (1, "a", ("t", (1.0, None)), [("d1", [("n", "v"), ("n", None), None], [[1, 2], [], None]), ("d2", [], None), None], "clash", {"k": [3, 1], "l": None}),
    (2, None, ("t", None), [], None, {}),
    (3, "c", None, None, "x", None),
    (4, "d", (None, (None, None)), [("d1", None, []), (None, None, None)], "y", {"z": []}),
]


def test_flat_tables(spark):
    tables = flat_tables(spark.createDataFrame(ROWS, SCHEMA), "person", ["id"])
    assert list(tables) == ["person", "person_visits", "person_tags", "person_visits_codes", "person_visits_marks", "person_tags_value", "person_visits_marks_element"]
    for table in tables.values():
        assert not any(f.dataType.typeName() in ("array", "struct", "map") for f in table.schema.fields)
    person = {r["id"]: r for r in tables["person"].collect()}
    assert [person[i]["visits"] for i in (1, 2, 3, 4)] == [3, 0, None, 2]
    assert (person[1]["place_town"], person[1]["place_town_"]) == ("t", "clash")
    codes = tables["person_visits_codes"].where("is_given").select("id", "visits_at", "codes_at", "name", "value")
    assert sorted(map(tuple, codes.collect()), key=str) == [(1, 0, 0, "n", "v"), (1, 0, 1, "n", None)]


def test_records_are_rebuilt(spark):
    records = spark.createDataFrame(ROWS, SCHEMA)
    tables = {name: table.repartition(3) for name, table in flat_tables(records, "person", ["id"]).items()}
    rebuilt = nested_records(tables, records.schema, "person", ["id"])
    assert rebuilt.columns == records.columns
    assert sorted(rebuilt.collect(), key=lambda r: r["id"]) == records.collect()
