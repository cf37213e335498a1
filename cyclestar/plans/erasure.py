"""Erase the personal data of riders who left long ago from every layer of the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.operators import publish
from cyclestar.plans.pipelines import Layout, resolve_as_of

#: Columns that become the empty text; birthdays become 1 January, so that ages stay usable.
PERSONAL = ("first", "last", "address")
BIRTHDAYS = ("birthday", "bod")


class LeftoverCopyError(RuntimeError):
    """An interrupted write left a copy of a table that may still hold erased data."""


def due_riders(riders: DataFrame, as_of: str | dt.date | None, keep_days: int) -> DataFrame:
    """The rider_id of those whose every row has an account end over ``keep_days`` days before ``as_of``."""
    ended = F.datediff(F.lit(resolve_as_of(as_of)), "account_end_date") > keep_days
    return (riders.groupBy("rider_id").agg(F.bool_and(F.coalesce(ended, F.lit(False))).alias("due"))
                  .where("due").select("rider_id"))


def erase_personal_data(rows: DataFrame, due: DataFrame, key: str) -> DataFrame:
    """``rows`` one for one, without the personal data of the riders in ``due``; nulls stay null."""
    def erased(name: str):
        new = F.trunc(name, "year") if name in BIRTHDAYS else F.when(F.col(name).isNotNull(), "")
        return F.when(F.col("_due"), new).otherwise(F.col(name)).alias(name)

    marked = rows.join(due.select(F.col("rider_id").alias(key), F.lit(True).alias("_due")), key, "left")
    return marked.select(*[erased(name) if name in PERSONAL + BIRTHDAYS else name for name in rows.columns])


def _holds_personal_data(rows: DataFrame, due: DataFrame, key: str) -> bool:
    found = F.lit(False)
    for name in rows.columns:
        if name in PERSONAL + BIRTHDAYS:
            blank = F.trunc(name, "year") if name in BIRTHDAYS else F.lit("")
            found = found | F.coalesce(F.col(name) != blank, F.lit(False))
    return not rows.where(found).join(due.select(F.col("rider_id").alias(key)), key, "left_semi").isEmpty()


def leftover_copies(spark: SparkSession, layout: Layout) -> list[str]:
    """Copies of the rider tables that interrupted writes left beside them."""
    folders = f"{layout.bronze_path('riders')}.__*"
    tables = [f"{namespace}.{table.name}" for namespace, name in ((layout.silver, "riders"), (layout.gold, "dim_users"))
              for table in spark.catalog.listTables(namespace) if table.name.startswith(f"{name}__")]
    return [*([folders] if publish.any_path(spark, folders) else []), *tables]


def erase_closed_accounts(spark: SparkSession, layout: Layout, as_of: str | dt.date | None = None,
                          keep_days: int = 365) -> list[str]:
    """Erase long-closed accounts from bronze and silver riders and the user dimension.

    Each table is written anew beside the old one and swapped in, and the old files are deleted;
    a failed write leaves the old table whole. A table without anything to erase isn't touched,
    so a second run changes nothing. Account dates stay, so an interrupted run can be repeated.
    Raises :class:`LeftoverCopyError` if earlier interrupted writes left copies, which someone has
    to look at and remove. Returns the names of the tables rewritten.
    """
    bronze = layout.bronze_path("riders")
    due = due_riders(spark.read.format(layout.fmt).load(bronze), as_of, keep_days)
    rewritten = []
    for name, key in ((layout.table(layout.gold, "dim_users"), "user_id"), (layout.table(layout.silver, "riders"), "rider_id")):
        if _holds_personal_data(spark.table(name), due, key):
            publish.write_table_overwrite(erase_personal_data(spark.table(name), due, key), name, layout.fmt)
            rewritten.append(name)
    rows = spark.read.format(layout.fmt).load(bronze)
    if _holds_personal_data(rows, due, "rider_id"):
        publish.write_path_replace(erase_personal_data(rows, due, "rider_id"), bronze, layout.fmt)
        rewritten.append(bronze)
    left = leftover_copies(spark, layout)
    if left:
        raise LeftoverCopyError(f"interrupted writes left copies that may hold erased data: {', '.join(left)}")
    return rewritten
