"""Conversions credited to traffic sources by how much paths depend on them.

The visits of a visitor are a path: from the start through the sources of the
visits to a conversion, or to its loss.  The paths of a site make an absorbing
Markov chain, in which a move is as likely as it is frequent.  A source is worth
the share of conversions that would be lost if every walk that comes to it ended
there.

That share follows from how often walks come from each state to each other one.
These expected visits are the sum of all powers of the table of moves.  Each
round squares the highest power and so doubles the number of powers in the sum;
both are joins of tables of moves, spread over the cluster by site and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISITOR = ["property_id", "user_id"]
START, CONVERTED, LOST, NO_SOURCE = "start", "converted", "lost", "none"
#: Moves less likely than this no longer change a sum of doubles.
NEGLIGIBLE = 1e-17


def source_paths(sessions: DataFrame) -> DataFrame:
    """Visits up to each visitor's first converted one, as states of the chain.

    ``state`` is the source behind an equals sign, or ``none``; ``before`` is the
    state before it and ``end`` the final state, at a path's last visit only.
    """
    in_order = Window.partitionBy(*VISITOR).orderBy("session_start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    state = F.coalesce(F.concat(F.lit("="), "source"), F.lit(NO_SOURCE))
    return (sessions.select(*VISITOR, "session_start", "is_converted",
                            state.alias("state"))
            .withColumn("before", F.coalesce(F.lag("state").over(in_order),
                                             F.lit(START)))
            .withColumn("end", F.when(F.col("is_converted"), CONVERTED).when(
                F.lead("state").over(in_order).isNull(), LOST))
            .withColumn("_over", F.count_if("is_converted").over(earlier) > 0)
            .where(~F.col("_over")).drop("_over"))


def move_shares(paths: DataFrame) -> DataFrame:
    """Per site, how likely each state is followed by each other one."""
    step = F.struct(F.col("before").alias("from"), F.col("state").alias("to"))
    last = F.struct(F.col("state").alias("from"), F.col("end").alias("to"))
    moves = (paths.select("property_id", F.inline(F.array(step, last)))
             .where(F.col("to").isNotNull())
             .groupBy("property_id", "from", "to").count())
    out = Window.partitionBy("property_id", "from")
    return moves.select("property_id", "from", "to",
                        (F.col("count") / F.sum("count").over(out))
                        .alias("share"))


def expected_visits(moves: DataFrame) -> DataFrame:
    """How often a walk from each state is expected in each other one.

    ``moves`` has property_id, from, to and share, and leaves the final states
    out.  The start of a walk counts as a visit.
    """
    states = (moves.select("property_id", F.explode(F.array("from", "to"))
                           .alias("from")).distinct())
    both = (states.select("property_id", "from", F.col("from").alias("to"),
                          F.lit(1.0).alias("share"), F.lit(True).alias("summed"))
            .union(moves.select("property_id", "from", "to", "share",
                                F.lit(False))).checkpoint())
    while True:
        power = both.where(~F.col("summed") & (F.col("share") > NEGLIGIBLE))
        if power.isEmpty():
            return both.where("summed").drop("summed")
        further = power.select("property_id", F.col("from").alias("to"),
                               F.col("to").alias("next"),
                               F.col("share").alias("further"))
        # The next power is the last one squared; its product with the sum
        # so far holds as many powers as that sum.
        longer = both.join(further, ["property_id", "to"]).select(
            "property_id", "from", F.col("next").alias("to"),
            (F.col("share") * F.col("further")).alias("share"), "summed")
        both = (longer.union(both.where("summed").select(*longer.columns))
                .groupBy("property_id", "from", "to", "summed")
                .agg(F.sum("share").alias("share"))
                .select(*both.columns).checkpoint())


def data_driven_attribution(sessions: DataFrame) -> DataFrame:
    """Credit each site's converting visitors to the sources on their paths.

    ``sessions`` has is_converted beside the columns of a visit.
    ``removal_effect`` is the share of conversions lost without the source, 0
    if no walk from it converts.  ``credited_visitors`` deals the converting
    visitors out in proportion to it.  A NULL source is one of its own; sites
    without a converting visitor have no rows.
    """
    paths = source_paths(sessions).checkpoint()
    shares = move_shares(paths)
    final = F.col("to").isin(CONVERTED, LOST)
    visits = expected_visits(shares.where(~final))
    converts = shares.where(F.col("to") == CONVERTED).select(
        "property_id", F.col("from").alias("to"),
        F.col("share").alias("converts"))
    # Chance of a conversion from each state on.
    success = (visits.join(converts, ["property_id", "to"])
               .groupBy("property_id", "from")
               .agg(F.sum(F.col("share") * F.col("converts"))
                    .alias("success")))
    overall = success.where(F.col("from") == START).select(
        "property_id", F.col("success").alias("overall"))
    returns = visits.where(F.col("from") == F.col("to")).select(
        "property_id", "to", F.col("share").alias("returns"))
    # Expected visits, over those of a walk that is there already: the chance
    # that a walk from the start ever comes to the state.
    reached = (visits.where((F.col("from") == START) & (F.col("to") != START))
               .join(returns, ["property_id", "to"])
               .select("property_id", F.col("to").alias("from"),
                       (F.col("share") / F.col("returns")).alias("reached")))
    holding = (paths.withColumn("_converted", F.max("is_converted").over(
                   Window.partitionBy(*VISITOR)))
               .where("_converted").select(*VISITOR, "state").distinct()
               .groupBy("property_id", F.col("state").alias("from"))
               .agg(F.count("*").alias("converted_paths")))
    converted = (paths.where("is_converted").groupBy("property_id")
                 .agg(F.count("*").alias("_converted")))
    effect = (F.coalesce("success", F.lit(0.0)) * F.col("reached")
              / F.col("overall"))
    site = Window.partitionBy("property_id")
    return (reached.join(overall, "property_id")
            .join(success, ["property_id", "from"], "left")
            .join(holding, ["property_id", "from"], "left")
            .join(converted, "property_id")
            .withColumn("removal_effect", effect)
            .select("property_id",
                    F.when(F.col("from") != NO_SOURCE,
                           F.substring("from", 2, 2 ** 31 - 1)).alias("source"),
                    F.coalesce("converted_paths", F.lit(0))
                    .alias("converted_paths"), "removal_effect",
                    (F.col("_converted") * F.col("removal_effect")
                     / F.sum("removal_effect").over(site))
                    .alias("credited_visitors")))
