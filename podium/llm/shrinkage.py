"""Empirical-Bayes rates for nested groups.

Each group's share of good outcomes is shrunk towards its parent's, top-down
from the share over all rows.  A level has one beta prior strength, estimated by
the method of moments from how much more its groups differ from their parents
than chance alone explains, so a group with few outcomes stays near its parent
and one with many speaks for itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import stored

_LEAST, _MOST = 1e-3, 0.5


def shrunk_rates(outcomes: DataFrame, levels: Sequence[str], good: str = "good", total: str = "total") -> DataFrame:
    """One row per finest group: the level columns and the posterior's `alpha` and `beta`.

    `outcomes` has the `levels` columns, coarsest first, and counts of good and
    of all outcomes.  A null level is the group ''.  A group without outcomes
    has its parent's rate.  All counting is grouped aggregation; only one
    number per level reaches the driver program.
    """
    groups = outcomes.groupBy(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]).agg(
        F.sum(good).cast("double").alias("good"), F.sum(total).cast("double").alias("total")
    )
    groups = stored(groups, "groups")
    whole = groups.agg(F.sum("good"), F.sum("total")).first()
    mean = ((whole[0] or 0.0) + 1) / ((whole[1] or 0.0) + 2)
    rates = None
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        own = groups.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("total").alias("total"))
        if rates is None:
            own = own.withColumn("mean", F.lit(mean))
        else:
            above = rates.select(*keys[:-1], (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"))
            own = own.join(above, keys[:-1])
        chance = F.col("mean") * (1 - F.col("mean"))
        moved = own.where("total > 0").agg(
            F.sum(F.col("total") * F.pow(F.col("good") / F.col("total") - F.col("mean"), 2) - chance), F.sum((F.col("total") - 1) * chance)
        ).first()
        alike = min(_MOST, max(_LEAST, moved[0] / moved[1])) if moved[1] else _LEAST
        strength = 1 / alike - 1
        rates = stored(
            own.select(
                *keys,
                (F.col("mean") * strength + F.col("good")).alias("alpha"),
                ((1 - F.col("mean")) * strength + F.col("total") - F.col("good")).alias("beta"),
            ),
            "rates",
        )
    return rates
