"""Mix sources to target weights by repeating or leaving out whole documents.

Each source has a target in words. Its documents are all expected equally often, and systematic
sampling turns these expectations into whole copies: they are summed along the source, one random
offset is added, and a document is taken once for each integer that the sum crosses at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestar.config import materialize
from cyclestar.llm.gathering import broadcast_if_small, number_rows
from cyclestar.operators.shape import repeat_rows

WORD = r"[^\x20\x09-\x0D]+"
#: Words of the mix for each word of the input.
SHARE = 1.5
#: Most copies of a document, and most of a source's target for each of its words.
MOST_COPIES = 2
#: Expected copies are whole multiples of 1 / ONE, so that their sums are exact.
ONE = 1 << 24


def source_targets(sources: DataFrame, total: float, most_copies: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, their shares of ``total`` words.

    Shares follow the weights but end at ``most_copies`` times a source's size; what is beyond
    is shared again among the others. Each pass adds up one row, however many sources there are.
    """
    limit, weight = F.col("source_size") * F.lit(float(most_copies)), F.col("weight")
    level, full = 0.0, -1
    while True:
        closed = limit <= weight * level
        state = sources.agg(F.coalesce(F.sum(F.when(closed, limit)), F.lit(0.0)).alias("given"),
                            F.coalesce(F.sum(F.when(~closed, weight)), F.lit(0)).cast("double").alias("weight"),
                            F.count_if(closed).alias("full")).first()
        if state.full == full or not state.weight:
            return sources.withColumn("target", F.least(limit, weight * level))
        level, full = max(level, (total - state.given) / state.weight), state.full


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = SHARE, most_copies: int = MOST_COPIES,
             seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix takes each document.

    ``docs`` has doc_id, text and source, ``weights`` one row per source with its weight; a null
    source is one source, and sources without a weight are left out of the mix. ``size`` counts
    words, a null text has none. A source's documents are summed by growing size for one half of
    them, then by falling size for the other, so that the words taken stay near the target. The
    same table and seed give the same mix, however the rows are dealt.
    """
    half = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(1)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size")).withColumn("half", half)
    placed = materialize(number_rows(
        sized, "place", F.col("source").asc_nulls_last(), F.col("half"),
        F.when(F.col("half") == 0, F.col("size")).otherwise(-F.col("size")), F.col("doc_id")))
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    given = weights.select(F.col("source").alias("name"), "weight")
    sources = materialize(sources.join(given, F.col("source").eqNullSafe(F.col("name")), "left")
                                 .select("source", "source_size", "first", F.coalesce("weight", F.lit(0)).alias("weight")))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(ONE))
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE)).otherwise(0)
    mixed = source_targets(sources, total, most_copies).select(
        F.col("source").alias("name"), "source_size", "target", "first", offset.alias("offset"),
        expected.cast("long").alias("expected"))

    def crossed(place: Column) -> Column:
        return F.shiftright(F.col("offset") + place * F.col("expected"), 24)

    place = F.col("place") - F.col("first")
    return (placed.join(broadcast_if_small(mixed, "name"), F.col("source").eqNullSafe(F.col("name")))
                  .select("doc_id", "source", "size", "source_size", "target",
                          (crossed(place + 1) - crossed(place)).alias("copies")))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``plan`` takes its doc_id, which is unique."""
    copies = plan.where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return repeat_rows(docs.join(copies, "doc_id"), "_copies").select(docs.columns)


def cycled_weights(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, weight): the given weights in turn over the sources by code point, null last."""
    numbered = number_rows(docs.select("source").distinct(), "number", F.col("source").asc_nulls_last())
    nth = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    return numbered.select("source", nth.alias("weight"))
