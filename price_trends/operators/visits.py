"""Visits to the dashboard, put together from its log of choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30
CHOICE = ("session_id", "selected_at", "code_dept", "commune")


def choices_by_visit(selections: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Distinct choices, each with the start of its visit (``debut``).

    A visit ends where a session makes no choice for more than ``pause_minutes``.
    A choice submitted repeatedly counts once.  Choices without a session or time
    are left out.

    Two choices in one time slot as long as a pause always share a visit, so only the
    slots of a session are put in order; a session with many choices is spread
    over tasks by slot.
    """
    micros = F.unix_micros("selected_at")
    pause = pause_minutes * 60_000_000
    choices = (selections.select(*CHOICE).dropna(subset=["session_id", "selected_at"]).distinct()
               .withColumn("slot", F.floor(micros / F.lit(pause))))
    slots = choices.groupBy("session_id", "slot").agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    in_order = Window.partitionBy("session_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    # The latest start so far is the start of a slot's visit.
    starts = slots.withColumn("start", F.when(begins, F.col("first"))).select(
        "session_id", "slot", F.timestamp_micros(F.last("start", ignorenulls=True).over(in_order)).alias("debut"))
    return choices.join(starts, ["session_id", "slot"]).select(*CHOICE, "debut")


def visits(choices: DataFrame) -> DataFrame:
    """One row per visit of :func:`choices_by_visit`: when it began and ended, how many
    choices it has and how many different departments and municipalities."""
    # One row per municipality of a visit, then one per visit: no visit's choices are gathered.
    chosen = choices.groupBy("session_id", "debut", "code_dept", "commune").agg(
        F.max("selected_at").alias("fin"), F.count(F.lit(1)).alias("choices"))
    by_dept = chosen.groupBy("session_id", "debut", "code_dept").agg(
        F.max("fin").alias("fin"), F.sum("choices").alias("choices"), F.count("commune").alias("communes"))
    return by_dept.groupBy("session_id", "debut").agg(
        F.max("fin").alias("fin"), F.sum("choices").alias("n_choix"), F.count("code_dept").alias("n_departements"),
        F.sum(F.when(F.col("code_dept").isNotNull(), F.col("communes")).otherwise(0)).alias("n_communes"))


def communes_chosen_together(selections: DataFrame, least_visits: int = 2) -> DataFrame:
    """Ordered pairs of municipalities chosen in at least ``least_visits`` common visits.

    ``support`` is the share of all visits with a municipality that have both,
    ``confiance`` the share of the first one's visits that also have the second, and
    ``lift`` how much that exceeds the second one's share of all visits.

    A municipality seen in fewer visits can't be part of such a pair and goes before
    any pair is made (the rule that frequent itemset mining rests on).  Pairs are
    counted once, before they are shuffled, and doubled at the end.
    """
    chosen = (choices_by_visit(selections).dropna(subset=["code_dept", "commune"])
              .select("session_id", "debut", F.struct("code_dept", "commune").alias("place")).distinct())
    total = chosen.select("session_id", "debut").distinct().count()
    counts = chosen.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_visits)
    frequent = chosen.join(counts, "place").select("session_id", "debut", "place", "n")
    first, second = (frequent.select("session_id", "debut", F.struct("place", "n").alias(x)) for x in "ab")
    pairs = (first.join(second, ["session_id", "debut"]).where(F.col("a.place") < F.col("b.place"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_visites")).where(F.col("n_visites") >= least_visits))
    both = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    share = F.col("n_visites") / F.col("p.x.n")
    return pairs.select("n_visites", both.alias("p")).select(
        F.col("p.x.place.code_dept").alias("code_dept"), F.col("p.x.place.commune").alias("commune"),
        F.col("p.y.place.code_dept").alias("code_dept_2"), F.col("p.y.place.commune").alias("commune_2"), "n_visites",
        (F.col("n_visites") / F.lit(total)).alias("support"), share.alias("confiance"),
        (share / (F.col("p.y.n") / F.lit(total))).alias("lift"))
