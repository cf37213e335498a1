"""The languages of a document as a mixture, learned from texts whose language is known.

Each language has a distribution of byte 4-grams. A document's units of a few words are
drawn from an unknown mix of languages, whose proportions expectation-maximisation finds.
The set of languages is the one with the best likelihood after a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestar.llm.gathering import count_vectors, release_memory
from cyclestar.llm.textgrams import chunks, text_buffer

GRAM_BITS = 16
UNIT_WORDS = 4
STEPS = 8
#: Grams overlap, so a unit's likelihood counts every letter about this many times.
OVERLAP = 4
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each hashed 4-gram (row) in each language (column)."""

    languages: list[str]
    scores: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 4-grams that end in a letter, each one's unit, and each unit's row.

    A-Z count as a-z; all other ASCII characters count as a space.
    """
    gap, none = pa.scalar("   ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(gap, texts.cast(pa.large_string()).fill_null(""), none)
    raw, offsets = text_buffer(padded)
    fold = np.arange(256, dtype=np.uint32)
    fold[:128] = 32
    fold[65:91] = fold[97:123] = np.arange(97, 123)
    raw = fold[raw]
    letters = raw != 32
    grams = raw.copy()
    for i in range(1, 4):
        grams[i:] |= raw[:-i] << np.uint32(8 * i)
    opens = letters.copy()
    opens[1:] &= ~letters[:-1]
    begins = np.flatnonzero(opens)
    row = np.searchsorted(offsets, begins, "right") - 1
    number = np.arange(len(begins)) - np.searchsorted(row, row)
    unit_of_word = np.cumsum(number % UNIT_WORDS == 0) - 1
    word = np.cumsum(opens)[letters] - 1
    slots = (grams[letters] * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    return slots.astype(np.int64), unit_of_word[word], row[number % UNIT_WORDS == 0]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the 4-grams of every text of ``docs`` (text, lang) per language; null lang is left out."""
    def tally(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for start, stop in chunks(batch["text"]):
            slots, unit, row = _grams(batch["text"].slice(start, stop - start))
            names = batch["lang"].slice(start, stop - start).dictionary_encode()
            codes = names.indices.to_numpy()[row[unit]] if len(slots) else slots
            for code, name in enumerate(names.dictionary.to_pylist()):
                yield name, slots[codes == code]

    counts = count_vectors(docs.where("lang is not null").select("text", "lang"), 1 << GRAM_BITS, tally)
    counts = {name: count for name, count in counts.items() if count.any()}
    if not counts:
        return LanguageModel([], np.empty((1 << GRAM_BITS, 0), np.float32))
    smooth = np.stack(list(counts.values()), axis=1) + 0.5
    return LanguageModel(list(counts), np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def _fit(units: np.ndarray, starts: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the given proportions: (proportions, log-likelihood) of each document."""
    counts = np.diff(np.append(starts, len(units)))
    for _ in range(steps):
        owned = units * np.repeat(share, counts, axis=0)
        owned /= owned.sum(axis=1, keepdims=True)
        share = np.add.reduceat(owned, starts, axis=0) / counts[:, None]
    total = np.log((units * np.repeat(share, counts, axis=0)).sum(axis=1))
    return share, np.add.reduceat(total, starts)


def language_shares(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Each text's share of each language; all zero for a text without letters."""
    shares = np.zeros((len(texts), len(model.languages)))
    slots, unit, row = _grams(texts)
    if not len(slots) or not model.languages:
        return shares
    units = np.add.reduceat(model.scores[slots], np.searchsorted(unit, np.arange(len(row))), axis=0) / OVERLAP
    units = np.exp(np.maximum(units - units.max(axis=1, keepdims=True), -60)).astype(np.float64)
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    counts = np.diff(np.append(starts, len(row)))
    even = np.full((len(starts), len(model.languages)), 1 / len(model.languages))
    share, _ = _fit(units, starts, even, STEPS)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, value = share.copy(), np.full(len(starts), -np.inf)
    for size in range(1, len(model.languages) + 1):
        # A likelihood is at most 1, so a larger set can only win while its penalty alone is smaller.
        left = -size * np.log(counts + 1) > value
        if not left.any():
            break
        some = np.where(rank < size, np.maximum(share, 1e-9), 0)[left]
        some, fit = _fit(units[np.repeat(left, counts)], np.cumsum(counts[left]) - counts[left],
                         some / some.sum(axis=1, keepdims=True), STEPS if size > 1 else 0)
        fit = fit - size * np.log(counts[left] + 1)
        better = fit > value[left]
        at = np.flatnonzero(left)[better]
        best[at], value[at] = some[better], fit[better]
    shares[row[starts]] = best
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with language, language_share and languages; columns of these names are replaced.

    ``docs`` has a text column. ``language`` has the largest share; ``languages`` lists all of
    the chosen set, largest share first. A text that is null or has no letter gets ``und``,
    share 0 and an empty list, and so does every text if nothing was learned.
    """
    docs = docs.drop("language", "language_share", "languages", "has_letter")
    shared, names = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        limit = max(1 << 16, (1 << 22) // max(4, len(model.languages)))
        for batch in batches:
            for start, stop in chunks(batch["text"], limit):
                part = batch.slice(start, stop - start)
                shares = language_shares(model, part["text"])
                known = pc.fill_null(part["has_letter"], False).to_numpy(zero_copy_only=False)
                sets = [[model.languages[i] for i in np.argsort(-row, kind="stable") if row[i] > 0] if ok else []
                        for row, ok in zip(shares, known)]
                top = shares.max(axis=1, initial=0)
                columns = [part[name] for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([found[0] if found else UNKNOWN for found in sets], pa.string()),
                     pa.array([float(value) if found else 0.0 for value, found in zip(top, sets)]),
                     pa.array(sets, pa.list_(pa.string()))],
                    [*names, "language", "language_share", "languages"])
        release_memory()

    schema = (docs.limit(0).withColumn("language", F.lit("")).withColumn("language_share", F.lit(0.0))
                  .withColumn("languages", F.array(F.lit(""))).schema)
    return docs.withColumn("has_letter", F.col("text").rlike(r"\p{L}")).mapInArrow(identify, schema)
