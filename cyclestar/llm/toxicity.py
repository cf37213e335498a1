"""Toxicity by comparing two Kneser-Ney language models, one of toxic and one of ordinary texts.

Every pair of neighbouring words is counted per class over all labelled texts. A word is scored
given the word before it where the pair's counts differ reliably between the classes, and
otherwise by its continuation counts: how many different words it follows. A word that is rare
in one class falls back on the continuation counts of both together. A text's score is its mean
log-likelihood ratio per word, turned into a probability by a logistic curve fitted to all
labelled texts. The tables grow with the vocabulary and are joined when too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestar.config import fresh_location, materialize
from cyclestar.llm.gathering import BROADCAST_BYTES, broadcast_if_small
from cyclestar.llm.textgrams import NOT_ALPHANUMERIC, chunks, mix, words

DISCOUNT = 0.75
#: A word's log ratio counts only beyond this margin. Smaller ones come mostly from topics and
#: repeated texts, and would outweigh a few plain words in a long text.
MARGIN = 2.0
#: A pair's log ratio counts only as far as it differs from the word's own by more than this many
#: standard errors. Most pairs are rare, and chance alone puts them in one class.
PAIR_ERRORS = 3.0
#: The curve is fitted to counts of texts in steps of mean ratio up to a limit.
STEP, STEPS = 0.001, 200
_PAIR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """(key, ratio): what each word or pair adds to the log-likelihood ratio; and the curve of the mean."""

    ratios: DataFrame
    slope: float = 0.0
    offset: float = 0.0


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digest of the word before each word (0 for a text's first), of the word, and each row's first word.

    Words are runs of letters and digits, A-Z folded to a-z. Their digests have 32 bits, so a pair
    fits one number; where two words share a digest, the rarer hardly changes the counts of the other.
    """
    found = words(texts, lower=True, gaps=NOT_ALPHANUMERIC)
    word = found.hashes >> np.uint64(32)
    before = np.zeros(len(word), np.uint64)
    before[1:] = word[:-1]
    before[found.first[:-1][np.diff(found.first) > 0]] = 0
    return before, word, found.first


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + word)


def count_pairs(labelled: DataFrame) -> DataFrame:
    """(pair, toxic, ordinary): how often each word pair of ``labelled`` occurs in either class.

    The upper half of ``pair`` is the digest of the first word, the lower half that of the second.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                before, word, first = _pairs(batch["text"].slice(start, stop - start))
                if not len(word):
                    continue
                toxic = np.repeat(batch["toxic"].slice(start, stop - start).to_numpy() == 1, np.diff(first))
                pairs, at = np.unique(before << np.uint64(32) | word, return_inverse=True)
                counts = [np.bincount(at[own], minlength=len(pairs)) for own in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), *map(pa.array, counts)],
                                                 ["pair", "toxic", "ordinary"])

    return (labelled.mapInArrow(tally, "pair long, toxic long, ordinary long")
                    .groupBy("pair").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _beyond(value: Column, limit: float | Column) -> Column:
    """``value`` moved towards 0 by ``limit``, and 0 within it."""
    return F.signum(value) * F.greatest(F.abs(value) - limit, F.lit(0.0))


def learn_ratios(labelled: DataFrame) -> DataFrame:
    """(key, ratio) of each word and word pair that tells the classes of ``labelled`` (text, toxic) apart.

    A pair's ratio is what it adds to that of its second word. Words that no text had add nothing.
    """
    spark = labelled.sparkSession
    path = fresh_location(spark, "word-pairs")
    count_pairs(labelled).write.parquet(path)
    pairs = spark.read.parquet(path).select(
        F.shiftrightunsigned("pair", 32).alias("before"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("word"),
        "toxic", "ordinary")
    follows = materialize(pairs.groupBy("word").agg(
        F.count_if(F.col("toxic") > 0).alias("toxic_follows"), F.count_if(F.col("ordinary") > 0).alias("ordinary_follows"),
        F.count(F.lit(1)).alias("follows")))
    names = ("toxic_follows", "ordinary_follows")
    total = follows.agg(F.sum("follows").alias("follows"), *(F.sum(name).alias(name) for name in names),
                        *(F.count_if(F.col(name) > 0).alias(f"{name}_words") for name in names)).first()
    if not all(total[name] for name in names):
        return spark.createDataFrame([], "key long, ratio double")
    toxic, ordinary = (F.log(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / total[name]
                             + F.col("follows") * (DISCOUNT * total[f"{name}_words"] / total[name] / total["follows"]))
                       for name in names)
    alone = follows.select("word", (toxic - ordinary).alias("alone"))
    contexts = materialize(pairs.groupBy("before").agg(F.sum("toxic").alias("toxic_total"),
                                                       F.sum("ordinary").alias("ordinary_total")))
    differs = (F.log((F.col("toxic") + 0.5) / (F.col("toxic_total") + 1))
               - F.log((F.col("ordinary") + 0.5) / (F.col("ordinary_total") + 1)) - F.col("alone"))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("ordinary") + 0.5))
    together = F.col("alone") + _beyond(differs, PAIR_ERRORS * error)
    added = (pairs.join(broadcast_if_small(alone), "word").join(broadcast_if_small(contexts), "before")
                  .select("before", "word", (_beyond(together, MARGIN) - _beyond(F.col("alone"), MARGIN)).alias("ratio"))
                  .where("ratio <> 0"))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (batch[name].to_numpy().view(np.uint64) for name in ("before", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(_pair_keys(before, word).view(np.int64)), batch["ratio"]],
                                             ["key", "ratio"])

    single = alone.select(F.col("word").alias("key"), _beyond(F.col("alone"), MARGIN).alias("ratio"))
    return materialize(single.where("ratio <> 0").unionAll(added.mapInArrow(key, "key long, ratio double")))


def mean_ratios(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``docs`` with ``ratio`` in place of text: the mean over the text's words, 0 without words."""
    docs = docs.drop("ratio")
    if 8 * len(ratios.columns) * ratios.count() > BROADCAST_BYTES:
        return _joined_means(docs, ratios)
    table = ratios.orderBy("key").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.append(table["key"].to_numpy(), np.iinfo(np.int64).max), np.append(table["ratio"].to_numpy(), 0.0)))
    others = [name for name in docs.columns if name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                part = batch.slice(start, stop - start)
                before, word, first = _pairs(part["text"])
                ratio = np.zeros(len(word))
                for own in (word.view(np.int64), _pair_keys(before, word).view(np.int64)):
                    at = np.searchsorted(keys, own)
                    ratio += np.where(keys[at] == own, values[at], 0)
                sums = np.append(0, np.cumsum(ratio))
                mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
                yield pa.RecordBatch.from_arrays([*(part[name] for name in others), pa.array(mean)],
                                                 [*others, "ratio"])

    return docs.mapInArrow(score, docs.select(*others, F.lit(0.0).alias("ratio")).schema)


def _joined_means(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``mean_ratios`` for a table too large to broadcast: every text's keys are joined with it."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                before, word, first = _pairs(batch["text"].slice(start, stop - start))
                sizes = np.diff(first)
                row = np.repeat(batch["text_row"].slice(start, stop - start).to_numpy(), sizes)
                both = np.concatenate((word, _pair_keys(before, word))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(row, 2)), pa.array(both), pa.array(np.tile(np.repeat(1 / np.maximum(sizes, 1), sizes), 2))],
                    ["text_row", "key", "share"])

    docs = materialize(docs.withColumn("text_row", F.monotonically_increasing_id()))
    means = (docs.select("text_row", "text").mapInArrow(keys, "text_row long, key long, share double")
                 .join(ratios, "key").groupBy("text_row").agg(F.sum(F.col("ratio") * F.col("share")).alias("ratio")))
    return (docs.drop("text").join(means, "text_row", "left").drop("text_row")
                .withColumn("ratio", F.coalesce("ratio", F.lit(0.0))))


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit both language models and the curve to all of ``labelled`` (text, toxic: 0 or 1).

    Rows with a null label are left out. With only one class, or none, every text later
    scores that class's share of the labels.
    """
    labelled = labelled.where("toxic is not null").select("text", "toxic")
    ratios = learn_ratios(labelled)
    step = F.round(F.least(F.greatest("ratio", F.lit(-STEP * STEPS)), F.lit(STEP * STEPS)) / STEP)
    counts = (mean_ratios(labelled, ratios).groupBy(step.alias("step"), F.col("toxic").cast("double"))
                                           .count().collect())
    if not counts:
        return ToxicityModel(ratios, offset=-np.inf)
    x, y, weight = np.array(counts, np.float64).T
    weights = np.zeros(2)
    inputs = np.stack((x * STEP, np.ones(len(x))), axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slopes = inputs.T @ (weight * (y - chance)) - 1e-4 * weights
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-4 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slopes), -50, 50)
    return ToxicityModel(ratios, float(weights[0]), float(weights[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) in place of text; null and empty texts score as neutral ones."""
    scored = mean_ratios(docs.drop("toxicity"), model.ratios)
    return scored.withColumn(
        "toxicity", 1 / (1 + F.exp(-(F.col("ratio") * model.slope + F.lit(model.offset))))).drop("ratio")
