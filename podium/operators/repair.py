"""Bring exported tables back under their declared keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import account_key
from podium.session import stable
from podium.sources import schemas
from podium.sources.tables import Tables

ACCOUNTS = {"client": "client_id", "photographer": "photographer_id"}
REPAIRED = ("client", "photographer", "photo_package", "enrollment", "purchase", "delivered_photo", "portfolio_photo")


def shared_accounts(accounts: DataFrame, key: str) -> DataFrame:
    """(account_id, merged_into) of accounts whose email belongs to one with a smaller id."""
    people = accounts.where(F.col("email").isNotNull()).select(F.col(key).alias("account_id"), account_key("email").alias("email"))
    first = people.groupBy("email").agg(F.min("account_id").alias("merged_into"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return people.join(first, "email").where("account_id <> merged_into").select("account_id", "merged_into").distinct()


def _referring(t: Tables, child: str, rows: DataFrame, merged: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """`rows` of a table with references to merged accounts moved and those without a parent settled.

    Adds `__changed`, whether a reference has another value than before.
    """
    changed: Column = F.lit(False)
    for table, column, parent, on_delete in schemas.FOREIGN_KEYS:
        if table != child:
            continue
        before = f"__{column}"
        rows = rows.withColumn(before, F.col(column))
        if parent in ACCOUNTS:
            moved = merged.where(F.col("account") == parent).select(F.col("account_id").alias(column), F.col("merged_into").alias("__to"))
            rows = rows.join(moved, column, "left").withColumn(column, F.coalesce("__to", column)).drop("__to")
        known = parents[parent].select(F.col(schemas.KEYS[parent]).alias(column)).distinct().withColumn("__known", F.lit(True))
        rows = rows.join(known, column, "left")
        if on_delete == "cascade":
            rows = rows.where(F.col(column).isNull() | F.col("__known"))
        else:
            rows = rows.withColumn(column, F.when(F.col("__known"), F.col(column)))
        rows = rows.drop("__known")
        changed = changed | ~F.col(column).eqNullSafe(F.col(before))
    return rows.select(*t[child].columns, changed.alias("__changed"))


def _new_rows(t: Tables, name: str, rows: DataFrame) -> DataFrame:
    """How many changed rows equal no row that the table had before."""
    columns = t[name].columns
    before = t[name].select(*[F.col(c).alias(f"__{c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns])
    return rows.where("__changed").join(before, same, "left_anti")


def _count(name: str, kind: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")


def repair_references(t: Tables) -> tuple[Tables, DataFrame, DataFrame]:
    """Merge accounts that share an email, then settle references without a parent.

    Emails are compared as in `account_key`; the account with the smallest id
    stays as stored, and everything that referred to the others refers to it.
    Clients and photographers are never merged with each other.  A reference
    without a parent is settled as if the parent had been deleted (see
    `schemas.FOREIGN_KEYS`), parents before their children, and equal enrolments stay
    once.  Returns the repaired tables, a report (table_name, rows_before,
    rows_after, rows_changed: rows that equal none before), and the merged
    accounts (account, account_id, merged_into).
    """
    merged = stable(reduce(DataFrame.unionByName, [
        shared_accounts(t[name], key).select(F.lit(name).alias("account"), "account_id", "merged_into") for name, key in ACCOUNTS.items()
    ]))
    parents = {"sport_event": t.sport_event}
    new: dict[str, DataFrame] = {}
    counts = []
    for name, key in ACCOUNTS.items():
        gone = merged.where(F.col("account") == name).select(F.col("account_id").alias(key))
        parents[name] = new[name] = t[name].join(gone, key, "left_anti").select(*t[name].columns)
    for name in REPAIRED[len(ACCOUNTS):]:
        # Stored once: the next tables' references, the report and the writer all read it.
        rows = _referring(t, name, t[name], merged, parents)
        if name == "enrollment":
            rows = rows.groupBy(*t[name].columns).agg(F.min("__changed").alias("__changed"))
        rows = stable(rows)
        parents[name] = new[name] = rows.drop("__changed")
        counts.append(_count(name, "rows_changed", _new_rows(t, name, rows)))
    for name in REPAIRED:
        counts += [_count(name, "rows_before", t[name]), _count(name, "rows_after", new[name])]
    kinds = ["rows_before", "rows_after", "rows_changed"]
    figure = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint").alias(kind)
    report = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*map(figure, kinds))
    return t.replace(**new), report, merged
