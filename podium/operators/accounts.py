"""Account identity: which emails are taken and whose they are.

Emails compare under the shop's collation (case, accents and trailing spaces
ignored); joins and grouping on the collated value are done by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import account_key
from podium.sources.tables import Tables


def account_emails(t: Tables) -> DataFrame:
    """Every stored account email with its role and id."""
    clients = t.client.select(
        F.col("email"), F.lit("client").alias("role"), F.col("client_id").alias("account_id")
    )
    photographers = t.photographer.select(
        F.col("email"), F.lit("photographer").alias("role"), F.col("photographer_id").alias("account_id")
    )
    return clients.unionByName(photographers)


def taken_keys(t: Tables, among: DataFrame | None = None) -> DataFrame:
    """Distinct collated email keys held by any client or photographer.

    With `among`, a table of keys, only those that it holds too.
    """
    keys = account_emails(t).select(account_key("email").alias("__key"))
    if among is not None:
        keys = keys.join(among.hint("shuffle_hash"), "__key", "left_semi")
    return keys.distinct()


def taken_emails(t: Tables, candidates: DataFrame) -> DataFrame:
    """For each distinct non-NULL candidate email: is it already an account's?"""
    wanted = candidates.select("email").where(F.col("email").isNotNull()).distinct()
    keys = taken_keys(t).withColumn("__taken", F.lit(True))
    joined = wanted.join(keys, account_key("email") == F.col("__key"), "left")
    return joined.select("email", F.coalesce("__taken", F.lit(False)).alias("taken"))


def resolve_accounts(t: Tables, emails: DataFrame) -> DataFrame:
    """Map each distinct non-NULL email to (role, account_id); clients win.

    The id is the smallest one of the winning role with that email.
    """
    wanted = emails.select("email").where(F.col("email").isNotNull()).distinct()
    best = (
        account_emails(t)
        .withColumn("__rank", F.when(F.col("role") == "client", 0).otherwise(1))
        .groupBy(account_key("email").alias("__key"))
        .agg(F.min_by(F.struct("role", "account_id"), F.struct("__rank", "account_id")).alias("__best"))
    )
    joined = wanted.join(best, account_key("email") == F.col("__key"), "left")
    return joined.select("email", F.col("__best.role").alias("role"), F.col("__best.account_id").alias("account_id"))
