"""Device identifiers of an event as one ordered array column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import DEVICE_ID_COLUMNS


def _each_id(value: Callable[[Column, Column], Column]) -> list[Column]:
    """``value(id, kind)`` for each id column in priority order, NULL where it is empty; ``kind`` numbers the columns."""
    return [F.when(F.col(c) != "", value(F.concat(F.lit(prefix), F.upper(F.col(c))), F.lit(kind)))
            for kind, (c, prefix) in enumerate(DEVICE_ID_COLUMNS)]


def device_ids() -> Column:
    """The event's non-empty device ids, upper-cased and prefixed, in priority order.

    Nothing is trimmed or hashed: a raw id and its hash are linked only by
    appearing on the same event. The same id can appear twice if two columns
    hold it.
    """
    return F.array_compact(F.array(*_each_id(lambda name, _: name)))


def primary_device_id() -> Column:
    """The event's first device id in priority order (NULL when it has none)."""
    return F.coalesce(*_each_id(lambda name, _: name))


def device_ids_with_kind() -> Column:
    """``device_ids`` as structs ``name, kind``."""
    return F.array_compact(F.array(*_each_id(lambda name, kind: F.struct(name.alias("name"), kind.alias("kind")))))


def id_number(name: Column, kind: Column, seed: int) -> Column:
    """A number for a device id: a hash whose last four bits are the id's kind.

    Two ids may share a number under one ``seed``; ``operators.identity.number_device_ids`` finds a seed without that.
    """
    return F.xxhash64(F.lit(seed), name).bitwiseAND(F.lit(-16).cast("bigint")).bitwiseOR(kind.cast("bigint"))


def kind_of_number(number: Column) -> Column:
    """The kind of the device id behind a number."""
    return number.bitwiseAND(F.lit(15).cast("bigint")).cast("int")


def device_numbers(seed: int) -> Column:
    """``device_ids`` as numbers."""
    return F.array_compact(F.array(*_each_id(lambda name, kind: id_number(name, kind, seed))))


def primary_device_number(seed: int) -> Column:
    """``primary_device_id`` as a number."""
    return F.coalesce(*_each_id(lambda name, kind: id_number(name, kind, seed)))


def has_device_id() -> Column:
    """True when any of the 15 id columns is non-empty."""
    cond = None
    for c, _ in DEVICE_ID_COLUMNS:
        test = F.col(c) != ""
        cond = test if cond is None else cond | test
    return cond


def device_ids_sql() -> str:
    """The same array as a DuckDB SQL expression over NULL-free id columns."""
    items = ", ".join(f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || upper({c}) END"
                      for c, p in DEVICE_ID_COLUMNS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"
