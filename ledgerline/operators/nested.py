"""Flat tables for nested records, and the way back.

The schema alone decides the tables: structures become plain columns, and each list
or map, at any depth, a table of its own. Its rows are keyed by the record's key and
the element's position in every list on the way to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Part:
    """A value of a nested record and the column that stands for it.

    ``column`` holds a plain value, whether there is a structure, or a list's length.
    """

    column: str
    kind: T.DataType
    fields: dict[str, Part] = field(default_factory=dict)
    table: FlatTable | None = None


@dataclass
class FlatTable:
    """A table's name, its key columns and what one of its rows holds."""

    name: str
    keys: list[str]
    row: Part

    def lists(self) -> Iterator[tuple[Part, list[str]]]:
        """The lists in a row, each with the names of the fields that lead to it."""
        todo = [(self.row, [])]
        while todo:
            part, path = todo.pop(0)
            if part.table:
                yield part, path
            todo += [(inner, [*path, name]) for name, inner in part.fields.items()]


def _free(name: str, taken: set[str]) -> str:
    """``name``, or a longer one where it is taken (upper and lower case count alike)."""
    while name.lower() in taken:
        name += "_"
    taken.add(name.lower())
    return name


def _part(name: str, kind: T.DataType, table: str, keys: list[str], taken: set[str], inside: str = "") -> Part:
    part = Part(_free(inside + name, taken), kind)
    if isinstance(kind, T.StructType):
        part.fields = {f.name: _part(f.name, f.dataType, table, keys, taken, f"{inside}{name}_") for f in kind.fields}
    elif isinstance(kind, T.ArrayType | T.MapType):
        element = kind.elementType if isinstance(kind, T.ArrayType) else _entry(kind)
        part.table = _table(f"{table}_{part.column}", element, [*keys, f"{part.column}_at"])
    return part


def _entry(kind: T.MapType) -> T.StructType:
    return T.StructType([T.StructField("key", kind.keyType, False), T.StructField("value", kind.valueType)])


def _table(name: str, row: T.DataType, keys: list[str]) -> FlatTable:
    taken: set[str] = set()
    keys = [*keys[:-1], _free(keys[-1], {key.lower() for key in keys[:-1]})]
    taken |= {key.lower() for key in keys}
    if not isinstance(row, T.StructType):
        return FlatTable(name, keys, _part("element", row, name, keys, taken))
    fields = {f.name: _part(f.name, f.dataType, name, keys, taken) for f in row.fields}
    return FlatTable(name, keys, Part(_free("is_given", taken), row, fields))


def flat_layout(schema: T.StructType, name: str, key: Sequence[str]) -> FlatTable:
    """The tables for records of a ``schema`` whose ``key`` columns name each of them."""
    rest = T.StructType([f for f in schema.fields if f.name not in key])
    return _table(name, rest, list(key))


def _flat_columns(part: Part, value: Column) -> Iterator[Column]:
    if part.table:
        yield F.when(value.isNotNull(), F.size(value)).alias(part.column)
    elif isinstance(part.kind, T.StructType):
        yield value.isNotNull().alias(part.column)
        for name, inner in part.fields.items():
            yield from _flat_columns(inner, value.getField(name))
    else:
        yield value.alias(part.column)


def flat_tables(records: DataFrame, name: str, key: Sequence[str]) -> dict[str, DataFrame]:
    """The flat tables of nested ``records``, by name; ``name`` is that of the records' own.

    ``key`` names columns that together are never null and differ in every record. A
    list's table is called like the one that it came from plus its own name. Its
    length stands in the list's place there: 0 for an empty list, null for none.
    """
    layout = flat_layout(records.schema, name, key)
    others = [F.col(f"`{c}`") for c in records.columns if c not in key]
    todo = [(layout, records.select(*key, F.struct(*others).alias("__row")))]
    found = {}
    while todo:
        table, rows = todo.pop(0)
        keys = [F.col(f"`{k}`") for k in table.keys]
        found[table.name] = rows.select(*keys, *_flat_columns(table.row, F.col("__row")))
        for part, path in table.lists():
            value = F.col("__row")
            for step in path:
                value = value.getField(step)
            value = F.map_entries(value) if isinstance(part.kind, T.MapType) else value
            todo.append((part.table, rows.select(*keys, F.posexplode(value).alias(part.table.keys[-1], "__row"))))
    return found


def _nested_value(part: Part) -> Column:
    """The value of a flat row, its lists being gathered in columns named for their tables."""
    column = F.col(f"`{part.column}`")
    if part.table:
        none = F.array().cast(T.ArrayType(_entry(part.kind) if isinstance(part.kind, T.MapType) else part.kind.elementType))
        whole = F.coalesce(F.col(f"`{part.table.name}`"), none)
        return F.when(column.isNotNull(), F.map_from_entries(whole) if isinstance(part.kind, T.MapType) else whole)
    if isinstance(part.kind, T.StructType):
        return F.when(column, F.struct(*(_nested_value(inner).alias(name) for name, inner in part.fields.items())))
    return column


def nested_records(tables: Mapping[str, DataFrame], schema: T.StructType, name: str, key: Sequence[str]) -> DataFrame:
    """The records of a ``schema`` that ``flat_tables`` made these ``tables`` from."""

    def rows_of(table: FlatTable) -> DataFrame:
        rows = tables[table.name]
        for part, _ in table.lists():
            place = part.table.keys[-1]
            element = F.struct(F.col(f"`{place}`").alias("at"), F.col("__row").alias("row"))
            in_order = F.array_sort(F.collect_list(element), lambda a, b: a["at"] - b["at"])
            lists = rows_of(part.table).groupBy(*(f"`{k}`" for k in table.keys))
            lists = lists.agg(F.transform(in_order, lambda x: x["row"]).alias(part.table.name))
            rows = rows.join(lists, table.keys, "left")
        return rows.select(*(f"`{k}`" for k in table.keys), _nested_value(table.row).alias("__row"))

    rows = rows_of(flat_layout(schema, name, key))
    return rows.select(*(F.col(f"`{c}`" if c in key else f"__row.`{c}`") for c in schema.fieldNames()))
