"""Influence of places that customers move between: where a random walker spends its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.session import checkpoint_root

FOLLOW = 0.85
#: Allowed relative error of a score, steps between two looks at it, and the most steps.
ERROR, STEPS_AT_ONCE, MOST_STEPS = 1e-4, 4, 400
#: Scores of up to so many places are broadcast (24 bytes each); those of more are shuffled.
MOST_BROADCAST = 1_000_000
#: A customer's move from many places to many others becomes pairs only up to so many.
MOST_PAIRS = 16


def moves(visits: DataFrame, user: str, place: str, day: str) -> tuple[DataFrame, DataFrame | None]:
    """Shares of the walkers at ``a`` that go to ``b``: direct ones, and those by way of a meeting point.

    A user moves from every place first visited on one day to every place first visited on the next such day.
    Where that would make very many pairs, all walkers meet at one point instead and spread from there, which
    gives the same shares from as many rows as there are places.
    """
    first = visits.groupBy(user, place).agg(F.min(day).alias("day"))
    days = first.groupBy(user, "day").agg(F.count("*").alias("places"))
    order = Window.partitionBy(user).orderBy("day")
    steps = days.select(user, "day", "places", F.lead("day").over(order).alias("next_day"),
                        F.lead("places").over(order).alias("next_places")).where("next_day is not null")
    steps = steps.withColumn("many", F.col("places") * F.col("next_places") > MOST_PAIRS)
    leaving = first.join(steps, [user, "day"]).select(user, F.col(place).alias("a"), "next_day", "next_places", "many")
    reached = first.select(user, F.col(place).alias("b"), F.col("day").alias("next_day"))
    ways = leaving.groupBy("a").agg(F.sum("next_places").alias("ways"))
    pairs = leaving.where("not many").join(reached, [user, "next_day"]).groupBy("a", "b").agg(F.count("*").alias("users"))
    direct = pairs.join(ways, "a").select("a", "b", (F.col("users") / F.col("ways")).alias("share"))
    crowded = leaving.where("many")
    if crowded.isEmpty():
        return direct, None
    point = F.struct(F.col(user).alias("user"), "next_day").alias("point")
    spread = steps.where("many").select(user, "next_day").join(reached, [user, "next_day"]).select(point, "b")
    return direct, crowded.join(ways, "a").select("a", point, (1 / F.col("ways")).alias("share")).join(
        spread.groupBy("point").agg(F.collect_list("b").alias("to")), "point").select("point", "a", "share", "to")


def influence(visits: DataFrame, user: str, place: str, day: str) -> DataFrame:
    """``place, score``: the long-run share of time of a walker who follows the users' moves.

    With probability 0.85 it moves on like a user of the place it is at, otherwise, and where
    no user moves on, it jumps to any place.  All jumps are equally likely everywhere, so scores are in proportion to
    the visits when one walker starts at every place and walks until its first jump.  Those are summed step by step.
    Soon every step brings the same visits but for a factor, so the steps still to come are added at once; the walkers
    that this leaves over or takes too many are sent on, until they are too few to matter.
    """
    checkpoint_root(visits.sparkSession)
    direct, crowded = moves(visits, user, place, day)
    direct = direct.checkpoint()
    crowded = crowded.checkpoint() if crowded is not None else None
    scores = visits.select(F.col(place).alias("a")).distinct().select("a", F.lit(1.0).alias("score"), F.lit(1.0).alias("new")).checkpoint()
    few = scores.count() <= MOST_BROADCAST

    def sent(walkers: DataFrame) -> DataFrame:
        """Where the ``new`` walkers of each place are one step later."""
        walkers = walkers.select("a", "new")
        walkers = F.broadcast(walkers) if few else walkers
        share = F.col("share") * F.col("new") * FOLLOW
        found = direct.join(walkers, "a").select(F.col("b").alias("a"), share.alias("new"))
        if crowded is not None:
            met = crowded.join(walkers, "a").groupBy("point").agg(F.sum(share).alias("new"), F.first("to").alias("to"))
            found = found.union(met.select(F.explode("to"), "new"))
        return found

    for _ in range(0, MOST_STEPS, STEPS_AT_ONCE):
        for _ in range(STEPS_AT_ONCE):
            here = scores.select("a", "score", F.col("new").alias("before"), F.lit(0.0).alias("new"))
            there = sent(scores).select("a", F.lit(0.0), F.lit(0.0), "new")
            steps = here.union(there).groupBy("a").agg(*[F.sum(c).alias(c) for c in ("score", "before", "new")])
            scores = steps.select("a", (F.col("score") + F.col("new")).alias("score"), "new")
        steps = steps.checkpoint()
        before, new = steps.agg(F.sum("before"), F.sum("new")).first()
        factor = new / before if before and 0 < new / before <= FOLLOW else 0.0
        ahead = factor / (1 - factor)
        left = (1 + ahead) * F.col("new") - ahead * F.col("before")
        scores = steps.select("a", (F.col("score") + ahead * F.col("before") + left).alias("score"), left.alias("new")).checkpoint()
        if (scores.agg(F.max(F.abs("new"))).first()[0] or 0.0) < ERROR:
            break
    else:
        raise RuntimeError(f"scores did not settle in {MOST_STEPS} steps")
    total = scores.agg(F.sum("score").alias("total"))
    return scores.crossJoin(F.broadcast(total)).select(F.col("a").alias(place), (F.col("score") / F.col("total")).alias("score"))
