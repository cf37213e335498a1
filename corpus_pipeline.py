"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps with all their
columns; the last returns the packed pieces. ``run`` writes every stage's result to the shared
folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.config import fresh_location, materialize
from cyclestar.llm.decontamination import MIN_ITEM_WORDS, benchmark_matches
from cyclestar.llm.exact_duplicates import exact_duplicates
from cyclestar.llm.gathering import broadcast_if_small
from cyclestar.llm.languages import UNKNOWN, identify_languages, learn_languages
from cyclestar.llm.near_duplicates import near_duplicates
from cyclestar.llm.packing import pack_documents
from cyclestar.llm.queries import documents, tokenizer_file


#: Marks the column that numbers the rows, as doc_id may repeat or be null. The mark is kept in the
#: schema, also in Parquet, so the column needs no name of its own.
_MARK = {"numbers_the_rows_of": "corpus_pipeline"}


def _row(docs: DataFrame) -> str | None:
    """The name of the column that numbers the rows of ``docs``, if it has one."""
    return next((field.name for field in docs.schema.fields if field.metadata == _MARK), None)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a numbering column under a name that no other column has."""
    if _row(docs):
        return docs
    taken, name = {column.lower() for column in docs.columns}, "document_row"
    while name in taken:
        name = f"_{name}"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata=_MARK))


def _fixed(docs: DataFrame) -> DataFrame:
    """``_numbered``, written once if the numbers are new so that they stay the same."""
    return docs if _row(docs) else materialize(_numbered(docs))


def _by_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs`` with the row number as doc_id."""
    return docs.select(F.col(_row(docs)).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are ``dropped``, the doc_id of that table."""
    dropped = materialize(dropped.select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(broadcast_if_small(dropped), F.col(_row(docs)) == F.col("_dropped"), "left_anti")


def _all_but_one(docs: DataFrame, copies: DataFrame, stays: Column) -> DataFrame:
    """The rows of each group but the one that ``stays`` picks, an aggregate of ``own_id`` and doc_id.

    ``copies`` has a row number as doc_id, and as ``head`` that of another row of its group, the
    same for the whole group. ``own_id`` is the doc_id that the documents came with.
    """
    copies = materialize(copies.select("doc_id", "head"))
    members = copies.unionAll(copies.select(F.col("head").alias("doc_id"), "head").distinct())
    own = docs.select(F.col(_row(docs)).alias("doc_id"), F.col("doc_id").cast("long").alias("own_id"))
    members = materialize(own.join(broadcast_if_small(members), "doc_id"))
    kept = members.groupBy("head").agg(stays.alias("kept")).select(F.col("kept.doc_id").alias("doc_id"))
    return members.join(broadcast_if_small(kept), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number the rows and drop documents without any letter, which are in no language.

    Labels in lang may all be missing.
    """
    docs = _numbered(docs)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns travel in one, so that none can clash with the result's.
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("document")
    found = identify_languages(docs.select(others, "text"), model).where(F.col("language") != UNKNOWN)
    return found.select(*[F.col("text") if field.name == "text" else
                          F.col("document")[field.name].alias(field.name, metadata=field.metadata)
                          for field in docs.schema.fields])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the largest doc_id of identical texts."""
    docs = _fixed(docs)
    copies = exact_duplicates(_by_row(docs)).where("not kept").withColumnRenamed("keep_id", "head")
    return _without(docs, _all_but_one(docs, copies, F.max(F.struct("own_id", "doc_id"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group linked by 80 % common five-word shingles."""
    docs = _fixed(docs)
    copies = near_duplicates(_by_row(docs)).where("not kept").withColumnRenamed("component_id", "head")
    return _without(docs, _all_but_one(docs, copies, F.min(F.struct(F.isnull("own_id"), "own_id", "doc_id"))))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or lightly edited.

    A short item counts only as whole lines or sentences, since many are common phrases.
    """
    docs = _fixed(docs)
    found = benchmark_matches(_by_row(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.where((F.col("item_words") >= MIN_ITEM_WORDS) | F.col("whole")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all remaining documents into 2048-token sequences; ``ids`` holds each piece's tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
