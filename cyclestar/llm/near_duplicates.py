"""Near-duplicate documents by fast similarity sketches, banding and exact set comparison.

1. Each text's distinct word shingles give one sketch, cut into bands. Documents that share
   a band are candidates; with the default bands a pair at similarity 0.8 is missed less
   than once in a million, and unrelated texts rarely meet.
2. Candidates form clusters. Only their texts are read again, and each cluster's full shingle
   sets meet in one task, which compares them exactly. A cluster beyond ``CLUSTER_ITEMS``
   is cut into blocks, and every two blocks meet in a task of their own.
3. Verified links give the components. Equal sets are compared once, so large groups of
   copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestar.config import materialize
from cyclestar.llm.gathering import broadcast_if_small, release_memory
from cyclestar.llm.sketches import band_keys, set_digests, shingle_sets, similarity_sketches
from cyclestar.llm.textgrams import chunks
from cyclestar.operators.components import component_links

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 60
ROWS_PER_BAND = 7
#: Shingles that meet in one task at most, unless two single texts have more.
CLUSTER_ITEMS = 2_000_000


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands) of each document; bands are null for an empty set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part["text"], shingle_words)
                keys = band_keys(similarity_sketches(sets, BANDS * ROWS_PER_BAND), ROWS_PER_BAND)
                digest = np.stack(set_digests(sets), axis=1)
                counts = np.diff(sets.first)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS),
                    pa.array(keys.view(np.int64).reshape(-1)), mask=pa.array(counts == 0))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts),
                     pa.array([row.tobytes() for row in digest], pa.binary()), bands],
                    ["doc_id", "n_shingles", "digest", "bands"])
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def candidate_clusters(sketches: DataFrame) -> DataFrame:
    """(doc_id, cluster, blocks): one document per distinct set of each cluster of candidates.

    ``blocks`` is the number of parts that the cluster's sets are cut into.
    """
    keys = sketches.where("doc_id is not null").select("doc_id", F.explode("bands").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("key", "hub"))
    links = component_links(keys.join(shared, "key").where("doc_id <> hub")
                                .select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")))
    members = links.unionAll(links.select(F.col("component").alias("node"), "component").distinct())
    distinct = (sketches.join(members, F.col("doc_id") == F.col("node"))
                        .groupBy(F.col("component").alias("cluster"), "digest")
                        .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("items")))
    distinct = materialize(distinct.select("cluster", "doc_id", "items"))
    halves = F.ceil(2 * F.col("total") / CLUSTER_ITEMS)
    sizes = (distinct.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"), F.sum("items").alias("total"))
                     .where("sets > 1")
                     .select("cluster", F.when(F.col("total") <= CLUSTER_ITEMS, 1).otherwise(halves)
                                         .alias("blocks")))
    return distinct.join(sizes, "cluster").select("doc_id", "cluster", "blocks")


def link_sets(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected by pairs at or over the similarity.

    Counts one document's overlap with all earlier ones at once, from an index of shingles,
    and returns (document, another of its component) pairs, one per document joined.
    """
    sizes = np.array([len(items) for items in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    posted, starts = owner[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    parent = np.arange(len(sets))
    links = []
    for row in range(1, len(sets)):
        mine = codes[firsts[row]:firsts[row + 1]]
        lengths = starts[mine + 1] - starts[mine]
        skips = np.repeat(starts[mine] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        shared = np.bincount(posted[skips + np.arange(len(skips))], minlength=len(sets))[:row]
        near = np.flatnonzero(100 * shared >= percent * (sizes[row] + sizes[:row] - shared))
        roots = np.unique(parent[near])
        if len(roots):
            links += [(int(docs[row]), int(docs[root])) for root in roots]
            parent[np.isin(parent, roots)] = roots[0]
            parent[row] = roots[0]
    return links


def verified_links(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(src, dst) links confirmed on full shingle sets, enough to connect every component."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part["text"], shingle_words)
                raw = [sets.items[a:b].tobytes() for a, b in zip(sets.first, sets.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["cluster"], part["blocks"], pa.array(raw, pa.binary())],
                    ["doc_id", "cluster", "blocks", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(group: list[tuple]) -> pa.RecordBatch:
            found = link_sets(np.array([row[0] for row in group]),
                              [np.frombuffer(row[1], np.uint64) for row in group], percent)
            src, dst = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                              ["src", "dst"])
        group, key = [], None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("cluster", "one", "other", "doc_id", "items"))
            for cluster, one, other, doc_id, items in zip(*columns):
                if (cluster, one, other) != key:
                    if len(group) > 1:
                        yield linked(group)
                    group, key = [], (cluster, one, other)
                group.append((doc_id, items))
        if len(group) > 1:
            yield linked(group)

    sets = (docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(clusters), "doc_id")
                .mapInArrow(gather, "doc_id long, cluster long, blocks long, items binary"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    meetings = F.expr("explode(sequence(0, blocks - 1))").alias("partner")
    placed = (sets.withColumn("mine", mine).select("*", meetings)
                  .where("blocks = 1 or partner <> mine")
                  .select("doc_id", "items", "cluster", F.least("mine", "partner").alias("one"),
                          F.greatest("mine", "partner").alias("other")))
    place = ["cluster", "one", "other"]
    return (placed.repartition(*place).sortWithinPartitions(*place)
                  .mapInArrow(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group of near copies.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are linked when
    their sets of distinct shingles have a Jaccard similarity of ``percent`` or more (0.8 or
    above, for which the bands are made). component_id is the least doc_id reachable over
    links, and that document is the one kept. A text without words, or null, has an empty set
    and is linked with nothing; so is a row without doc_id, which has no component_id and is
    kept. Runs Spark jobs immediately.
    """
    sketches = materialize(sketch_documents(docs, shingle_words))
    clusters = materialize(candidate_clusters(sketches))
    links = component_links(verified_links(docs, clusters, shingle_words, percent))
    classes = (sketches.where("n_shingles > 0 and doc_id is not null")
                       .groupBy("digest").agg(F.min("doc_id").alias("first_copy"))
                       .join(links, F.col("first_copy") == F.col("node"), "left")
                       .select("digest", F.coalesce("component", "first_copy").alias("component")))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
                    .select("doc_id", "n_shingles",
                            F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
                    .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
