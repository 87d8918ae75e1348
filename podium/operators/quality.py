"""Data-quality checks over the stored tables.

The constraint report reads each table in as few passes as possible: its
key, not-null and length checks share one grouped aggregation; each table's
foreign keys share one pass that joins the table to every parent's distinct
keys; collated uniqueness is one more grouped count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import account_key
from podium.sources import schemas
from podium.sources.tables import Tables

# Primary key columns per table.
PRIMARY_KEYS = {
    "client": ["client_id"],
    "photographer": ["photographer_id"],
    "sport_event": ["event_id"],
    "photo_package": ["package_id"],
    "enrollment": ["event_id", "photographer_id"],
    "purchase": ["purchase_id"],
    "delivered_photo": ["photo_id"],
    "portfolio_photo": ["photo_id"],
}

# Declared NOT NULL columns (besides keys).
NOT_NULL = {
    "client": ["first_name", "last_name", "email"],
    "photographer": ["first_name", "last_name", "email"],
    "photo_package": ["photographer_id"],
    "sport_event": ["name"],
}

# Columns declared UNIQUE, compared under the account collation.
UNIQUE = {"client": ["email"], "photographer": ["email"]}

# Declared maximum lengths in characters, per table and column.
MAX_LENGTHS = {
    "client": {"first_name": 200, "last_name": 200, "email": 150, "phone": 20},
    "photographer": {
        "first_name": 200, "last_name": 200, "email": 150, "phone": 20,
        "specialty": 255, "experience": 100, "photo_path": 1000,
    },
    "sport_event": {"name": 200, "venue": 200, "organizer": 200},
    "photo_package": {"name": 100, "coverage": 500, "description": 1000},
    "purchase": {
        "athlete": 200, "category": 100, "division": 50, "team": 150, "races": 500, "payment_method": 100,
    },
    "delivered_photo": {"path": 1000},
    "portfolio_photo": {"path": 1000},
}

_REPORT_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def _rows(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of 'rule|column' counts into report rows."""
    long = counts.unpivot([], counts.columns, "__check", "violations")
    parts = F.split("__check", r"\|")
    return long.select(
        F.lit(table).alias("table_name"),
        parts.getItem(0).alias("rule"),
        parts.getItem(1).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def _row_rules(t: Tables, table: str) -> DataFrame:
    """Primary key, not-null and length counts of one table in one grouped pass.

    Rows are grouped by key with their not-null and length failures summed
    per key (a partial aggregate before the shuffle); a second, global
    aggregate then counts rows whose key is NULL or shared, and adds up the
    per-key failures.
    """
    keys = PRIMARY_KEYS[table]
    checks: dict[str, Column] = {}
    for c in NOT_NULL.get(table, []):
        checks[f"not_null|{c}"] = F.col(c).isNull()
    for c, limit in MAX_LENGTHS.get(table, {}).items():
        checks[f"length|{c}"] = F.char_length(c) > limit
    per_key = t[table].groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()],
    )
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    violating = F.when(null_key | (F.col("__n") > 1), F.col("__n")).otherwise(0)
    totals = per_key.agg(
        F.coalesce(F.sum(violating), F.lit(0)).alias(f"primary_key|{','.join(keys)}"),
        *[F.coalesce(F.sum(F.col(f"`{name}`")), F.lit(0)).alias(name) for name in checks],
    )
    return _rows(table, totals)


def _unique(t: Tables, table: str, column: str) -> DataFrame:
    """Rows whose value, compared under the account collation, repeats."""
    shared = (
        t[table]
        .where(F.col(column).isNotNull())
        .groupBy(account_key(column).alias("__key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    )
    return shared.select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(column).alias("column_name"), "violations"
    )


def _foreign_keys(t: Tables, child: str) -> DataFrame:
    """Non-NULL references without a parent row, for every foreign key of one table.

    The child is read once.  Its rows are counted per referenced id before the
    shuffle, so only ids, and no rows, look for their parents.
    """
    fks = [(column, parent, schemas.KEYS[parent]) for c, column, parent, _ in schemas.FOREIGN_KEYS if c == child]
    ids = F.array(*[F.struct(F.lit(i).alias("fk"), F.col(column).alias("id")) for i, (column, _, _) in enumerate(fks)])
    counted = t[child].select(F.inline(ids)).where("id is not null").groupBy("fk", "id").agg(F.count(F.lit(1)).alias("n"))
    parents = reduce(DataFrame.unionByName, [t[parent].select(F.lit(i).alias("fk"), F.col(key).alias("id")) for i, (_, parent, key) in enumerate(fks)])
    lost = counted.join(parents, ["fk", "id"], "left_anti")
    return _rows(child, lost.agg(*[
        F.coalesce(F.sum(F.when(F.col("fk") == i, F.col("n"))), F.lit(0)).alias(f"foreign_key|{column}") for i, (column, _, _) in enumerate(fks)
    ]))


def constraint_report(t: Tables) -> DataFrame:
    """One row per declared check with its violation count (0 included)."""
    parts: list[DataFrame] = [_row_rules(t, table) for table in PRIMARY_KEYS]
    parts += [_unique(t, table, c) for table, cols in UNIQUE.items() for c in cols]
    children = sorted({child for child, _, _, _ in schemas.FOREIGN_KEYS})
    parts += [_foreign_keys(t, child) for child in children]
    return reduce(DataFrame.unionByName, parts).select(*_REPORT_COLUMNS)


# Purchase content compared to find repeated submissions: everything but the
# id and the delivered flag.
PURCHASE_CONTENT = [
    "package_id", "client_id", "event_id", "purchase_date", "athlete", "age",
    "category", "division", "team", "races", "payment_method",
]


def duplicate_purchases(t: Tables) -> DataFrame:
    """Purchases repeating another's content under a new id.

    Groups of equal content (NULL equal to NULL) are counted with a grouped
    aggregate and joined back by a content hash plus null-safe equality, so
    a group holding a large share of all purchases is still split by the
    join's skew handling instead of being gathered into one task.
    """
    content = t.purchase.withColumn("__h", F.xxhash64(*PURCHASE_CONTENT))
    groups = (
        content.groupBy("__h", *PURCHASE_CONTENT)
        .agg(F.min("purchase_id").alias("first_purchase_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    g = groups.select("__h", "first_purchase_id", "copies", *[F.col(c).alias(f"__g_{c}") for c in PURCHASE_CONTENT])
    cond = [F.col("__h") == F.col("__gh")] + [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in PURCHASE_CONTENT]
    joined = content.join(g.withColumnRenamed("__h", "__gh"), cond, "inner")
    return joined.select("purchase_id", "first_purchase_id", "copies")


def reconcile_delivered_flags(t: Tables) -> tuple[Tables, DataFrame]:
    """Mark purchases delivered when photos exist but the flag was never set.

    Returns the corrected tables and one row per fixed purchase with its
    number of photos.
    """
    photos = t.delivered_photo.where(F.col("purchase_id").isNotNull()).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("photos")
    )
    unflagged = t.purchase.where(~F.coalesce(F.col("delivered"), F.lit(False))).select("purchase_id")
    fixed = unflagged.join(photos, "purchase_id", "inner")
    marks = fixed.select("purchase_id", F.lit(True).alias("__fix"))
    purchase = t.purchase.join(marks, "purchase_id", "left").select(
        *[
            F.when(F.col("__fix").isNotNull(), F.lit(True)).otherwise(F.col("delivered")).alias("delivered")
            if c == "delivered"
            else F.col(c)
            for c in t.purchase.columns
        ]
    )
    return t.replace(purchase=purchase), fixed.select("purchase_id", "photos")
