"""Differences between two states of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.warehouse import Warehouse


def _changed_rows(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose rows differ. Both states go through one aggregation by key, which also pairs NULL keys."""
    key = schemas.WAREHOUSE_KEYS[table]
    row = F.struct(*[c for c in new.columns if c not in key])
    both = old.select(*key, row.alias("old"), F.lit(None).cast(new.select(row).schema[0].dataType).alias("new")).unionByName(
        new.select(*key, F.lit(None).cast(old.select(row).schema[0].dataType).alias("old"), row.alias("new")))
    paired = both.groupBy(*key).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return paired.select(F.lit(table).alias("table_name"), F.concat_ws("/", *key).alias("row_key"), change.alias("change")).where(
        F.col("change").isNotNull())


def _one_sided(table: str, rows: DataFrame, change: str) -> DataFrame:
    """Every key of a table that only one state has; no other column is read."""
    key = schemas.WAREHOUSE_KEYS[table]
    return rows.select(*key).distinct().select(F.lit(table).alias("table_name"), F.concat_ws("/", *key).alias("row_key"), F.lit(change).alias("change"))


def table_changes(table: str, old: DataFrame | None, new: DataFrame | None) -> DataFrame | None:
    """The changed rows of one table, which either state may lack; None where both do."""
    if old is not None and new is not None:
        return _changed_rows(table, old, new)
    if old is not None:
        return _one_sided(table, old, "removed")
    return None if new is None else _one_sided(table, new, "added")


def warehouse_changes(old: Warehouse, new: Warehouse) -> DataFrame:
    """Every row that one state of the warehouse has more, less or otherwise than the other: table, key as text, change."""
    return reduce(DataFrame.unionByName, (_changed_rows(name, old.table(name), new.table(name)) for name in Warehouse.NAMES))
