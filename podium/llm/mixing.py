"""Mixing of sources, languages and topics to target weights.

The tokens of every (source, language, topic) cell are counted, then the cells'
weights are raked: scaled to the target shares of one column after the other
until all of them fit. No cell can give more tokens than it has, so a cell that
reaches its bound stays there and the others make up for it. A target above all
that a value has can't be met without repeating documents; it is lowered to what
there is, and the rest goes to the other values. Documents are kept at random
with the probability that gives their cell its weight.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import GAP, stage

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
# Exponents that flatten the natural shares: 1 leaves them, 0 makes all equal.
FLATTEN = {"source": 0.5, "lang": 0.7, "topic": 0.7}
KEEP_SHARE = 0.6
TOLERANCE = 0.001
MAX_ROUNDS = 50
SALT = 20


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, GAP)))


def form(text: Column) -> Column:
    """A topic for collections that have none: the form of the text."""
    length = F.length(F.coalesce(text, F.lit("")))
    return (
        F.when(text.contains(" | "), "table")
        .when(length < 500, "note")
        .when(length < 5000, "article")
        .otherwise("long read")
    )


def equal_all(left: str, right: str, columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))


def flattened(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares (value, share) that follow the natural ones to the given power."""
    return cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def reachable(wanted: DataFrame, margin: DataFrame) -> DataFrame:
    """(value, target, goal): target shares, lowered to what each value has, the others raised alike.

    margin has (found, most): how much of the mixture a value could be at most.
    Each round fixes further values at their bound, so there are at most as
    many rounds as values, and mostly a few.
    """
    joined = margin.join(wanted, F.col("found").eqNullSafe(F.col("value")))
    rows = stage(joined.select("value", F.col("share").alias("target"), "most"), "targets")
    scale, fixed = 1.0, None
    while True:
        short = F.col("target") * scale >= F.col("most")
        s = rows.agg(
            F.count_if(short).alias("n"),
            F.sum(F.when(short, F.col("most")).otherwise(0.0)).alias("most"),
            F.sum(F.when(short, 0.0).otherwise(F.col("target"))).alias("target"),
        ).first()
        if s["n"] == fixed or not s["target"]:
            return rows.select("value", "target", F.least(F.col("target") * scale, "most").alias("goal"))
        fixed, scale = s["n"], (1 - s["most"]) / s["target"]


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float) -> DataFrame:
    """cells (the margin columns and tokens) with weight, most, and target and reached share for each margin.

    weight is a cell's share of a mixture of keep_share of all tokens, at most
    all that the cell has (most). targets holds (value, share) for each margin;
    shares are relative. Values without a target, or with a share of 0 or less,
    get weight 0; targets for values that don't occur are left out. Stops when
    no margin is off by more than TOLERANCE of the whole, or after MAX_ROUNDS
    with a warning, as contradictory targets never fit; the reached shares say
    how near they came. All weights are 0 if no token has a target.
    """
    columns = tuple(targets)
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    most = (F.col("tokens") / F.lit(budget or 1.0)).alias("most")
    open_cells, shares = cells.where("tokens > 0").select(*columns, most), {}
    for c, target in targets.items():
        shares[c] = target.where("share > 0").groupBy("value").agg(F.max("share").alias("share"))
        open_cells = open_cells.join(shares[c].select("value"), F.col(c).eqNullSafe(F.col("value")), "left_semi")
    open_cells = stage(open_cells, "cells")
    goals = {}
    for c in columns:
        margin = open_cells.groupBy(F.col(c).alias("found")).agg(F.sum("most").alias("most"))
        present = margin.join(shares[c], F.col("found").eqNullSafe(F.col("value")))
        total = present.agg(F.sum("share")).first()[0] or 1.0
        goals[c] = stage(reachable(present.select("value", (F.col("share") / total).alias("share")), margin), "goals")

    def sums(weighted: DataFrame, c: str) -> DataFrame:
        at_bound = F.sum(F.when(F.col("weight") >= F.col("most"), F.col("weight")).otherwise(0.0)).alias("at_bound")
        found = weighted.groupBy(F.col(c).alias("found")).agg(F.sum("weight").alias("now"), at_bound)
        return found.join(goals[c], F.col("found").eqNullSafe(F.col("value"))).drop("found")

    weighted = open_cells.withColumn("weight", F.col("most") * keep_share)
    off = None
    for _ in range(MAX_ROUNDS if budget else 0):
        for c in columns:
            joined = weighted.join(sums(weighted, c), F.col(c).eqNullSafe(F.col("value")))
            # Only cells below their bound can grow.
            grown = F.least("most", F.col("weight") * (F.col("goal") - F.col("at_bound")) / (F.col("now") - F.col("at_bound")))
            more = F.when(F.col("weight") >= F.col("most"), F.col("weight")).otherwise(grown)
            weight = F.when(F.col("goal") <= F.col("now"), F.col("weight") * F.col("goal") / F.col("now")).otherwise(more)
            weighted = stage(joined.select(*columns, "most", weight.alias("weight")), "cells")
        gaps = (sums(weighted, c).select(F.abs(F.col("goal") - F.col("now")).alias("off")) for c in columns)
        off = reduce(DataFrame.union, gaps).agg(F.max("off")).first()[0]
        if off is None or off < TOLERANCE:
            break
    else:
        if off is not None:
            log.warning("the targets contradict each other: shares are off by up to %.4f", off)
    fitted = weighted.alias("w").drop("most")
    out = cells.alias("c").join(fitted, equal_all("c", "w", columns), "left").select("c.*", most, F.coalesce("weight", F.lit(0.0)).alias("weight"))
    for c in columns:
        reached = sums(weighted, c).select("value", F.col("target").alias(f"{c}_target"), F.col("now").alias(f"{c}_reached"))
        out = out.join(reached, F.col(c).eqNullSafe(F.col("value")), "left").drop("value")
    return stage(out, "cells")


def mix(docs: DataFrame, keep_share: float = KEEP_SHARE, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """docs with a column mixed: topic, n_tokens, weight, probability, kept, and the shares of its cell's values.

    Of source, lang and topic it holds the target share of all kept tokens and
    the reached one, which is lower where a value has too few tokens.
    Every input row gives one row. Null sources and languages are values of
    their own. Without targets the natural shares are flattened. The draw
    depends on doc_id and text alone, so a repeated run, or a task that runs
    again, keeps the same documents, and equal rows stay or go together.
    An input column named mixed is replaced; one named topic is used in place
    of the form of the text.
    """
    kept = [c for c in docs.columns if c != "mixed"]
    topic = F.col("topic") if "topic" in kept else form(F.col("text"))
    rows = docs.select(
        F.struct(*kept).alias("row"), "source", "lang", topic.cast("string").alias("topic"), word_count(F.col("text")).alias("n_tokens")
    )
    cells = stage(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    targets = targets or {c: flattened(cells, c, FLATTEN[c]) for c in MARGINS}
    probability = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") / F.col("most"))).otherwise(F.lit(keep_share))
    drawn = rake(cells, targets, keep_share).withColumn("probability", probability)
    draw = F.pmod(F.xxhash64(F.col("row.doc_id"), F.col("row.text"), F.lit(SALT)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = rows.alias("d").join(drawn.alias("c"), equal_all("d", "c", MARGINS), "left")
    mixed = F.struct(
        F.col("d.topic").alias("topic"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("weight"),
        F.col("probability"),
        (draw < F.col("probability")).alias("kept"),
        *(F.col(f"{c}_{what}") for c in MARGINS for what in ("target", "reached")),
    )
    return joined.select(*(F.col("row")[c].alias(c) for c in kept), mixed.alias("mixed"))


def sample_to_weights(docs: DataFrame) -> DataFrame:
    """The drawn documents, with their columns unchanged."""
    return mix(docs).where("mixed.kept").select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its cell, the cell's raked weight, its probability and whether it is drawn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    return mix(docs).select("doc_id", "source", "lang", "mixed.*")
