"""Document operators against brute force on small tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclestar.config import fresh_location
from cyclestar.llm.decontamination import allowed_edits, benchmark_matches
from cyclestar.llm.exact_duplicates import exact_duplicates
from cyclestar.llm.near_duplicates import near_duplicates
from cyclestar.llm.packing import pack_documents
from cyclestar.llm.repeated_passages import remove_repeated_passages
from cyclestar.llm.wavelet import read_documents, token_occurrences, write_token_shards

#: Columns whose names the operators also use inside.
CLASHES = {"cluster": "x", "digest": 1, "key": 2, "start": "y", "text_": 0}


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: unique ones, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(3)
    texts = [" ".join(word(rng) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    passage = " ".join(word(rng) for _ in range(30))
    texts += texts[:10] + [texts[0]] * 20
    for text in texts[10:30]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [f"{text}\n{passage}  \t{text[:50]}" for text in texts[30:50]]
    texts += [None, "", " \n", "one", "One", "two words", " ".join(["same"] * 40), "word " * 30_000,
              "<|endoftext|> \\ </turn>  x", "a\n \nb   c   d"]
    return [(number, text) for number, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return frame.withColumns({name: F.lit(value) for name, value in CLASHES.items()})


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def tokens_of(name: str, text: str | None, end: int) -> bytes:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def test_near_duplicates(docs, rows, none):
    def shingles(text, size):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return ({tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if len(parts) >= size
                else {tuple(parts)} - {()})
    for size in (2, 5):
        sets = {doc: shingles(text, size) for doc, text in rows}
        root = {doc: doc for doc in sets}
        for one in sets:
            for two in range(one):
                both = len(sets[one] & sets[two])
                if both and 100 * both >= 80 * len(sets[one] | sets[two]):
                    high, low = sorted((root[one], root[two]), reverse=True)
                    root = {doc: low if at == high else at for doc, at in root.items()}
        found = {row.doc_id: tuple(row[1:]) for row in near_duplicates(docs, size).collect()}
        assert found == {doc: (len(sets[doc]), root[doc], root[doc] == doc) for doc in sets}
    assert near_duplicates(none).count() == 0


def test_near_duplicates_in_blocks(docs, monkeypatch):
    whole = {row.doc_id: row.component_id for row in near_duplicates(docs, 2).collect()}
    monkeypatch.setattr("cyclestar.llm.near_duplicates.CLUSTER_ITEMS", 300)
    assert {row.doc_id: row.component_id for row in near_duplicates(docs, 2).collect()} == whole


def test_row_without_id_is_kept(spark):
    frame = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.kept) for row in near_duplicates(frame).collect()) == [
        (0, True), (0, True), (3, True)]
    assert sorted((row.doc_id or 0, row.kept) for row in exact_duplicates(frame).collect()) == [
        (0, False), (0, False), (3, True)]


def test_repeated_passages(docs, rows, none):
    for window in (13, 4):
        first, expected = {}, {}
        for doc, text in rows:
            parts = (text or "").encode().split()
            runs = [tuple(parts[i:i + window]) for i in range(len(parts) - window + 1)]
            gone = {i + k for i, run in enumerate(runs) if first.setdefault(run, doc) < doc for k in range(window)}
            expected[doc] = (len(parts), len(gone),
                             b" ".join(part for i, part in enumerate(parts) if i not in gone).decode())
        assert {row.doc_id: tuple(row[1:]) for row in remove_repeated_passages(docs, window).collect()} == expected
    assert remove_repeated_passages(none).count() == 0


def test_exact_duplicates(docs, rows, none):
    groups = collections.defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    expected = {doc: (hashlib.sha256((text or "").encode()).digest(), max(groups[text or ""]),
                      len(groups[text or ""]), doc == max(groups[text or ""])) for doc, text in rows}
    assert {row.doc_id: (bytes(row.digest), *row[2:]) for row in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(none).count() == 0


def test_exact_duplicates_against_history(spark):
    history = spark.createDataFrame([(1, "old"), (2, "old"), (3, None)], "doc_id long, text string")
    new = spark.createDataFrame([(10, "old"), (11, "new"), (12, "new"), (13, "")], "doc_id long, text string")
    found = {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in exact_duplicates(new, history).collect()}
    assert found == {10: (2, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (3, 1, False)}
    assert exact_duplicates(new, history.limit(0)).where("kept").count() == 3


def test_token_shards_round_trip(spark, docs, rows, none, monkeypatch):
    monkeypatch.setattr("cyclestar.llm.wavelet.SHARD_TOKENS", 5000)
    name, path = "byte_bpe_50k.json", fresh_location(spark, "shards")
    write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], name), 2)
    expected, start = {}, 0
    for doc, text in rows:
        ids = tokens_of(name, text, 2)
        expected[doc] = (start, ids)
        start += len(ids) // 4
    assert {row.doc_id: (row.start, bytes(row.ids)) for row in read_documents(spark, path).collect()} == expected
    everything = np.frombuffer(b"".join(ids for _, ids in expected.values()), "<u4")
    for token in (2, 262, 50000, 10 ** 6):
        assert (token_occurrences(spark, path, token).agg(F.sum("occurrences")).first()[0]
                == int((everything == token).sum()))
    empty = fresh_location(spark, "shards")
    write_token_shards(none, empty, os.path.join(os.environ["TOKENIZER_DIR"], name), 2)
    assert read_documents(spark, empty).count() == 0


def test_packing_places_every_token_once(docs, rows, none):
    name = "word_bpe_49k.json"
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pieces = pack_documents(docs.coalesce(1), path, 1, 512).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length <= 4 * 512
        by_doc[piece.doc_id].append((piece.start, bytes(piece.ids)))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc, text in rows:
        assert b"".join(ids for _, ids in sorted(by_doc[doc])) == tokens_of(name, text, 1)
    for places in by_sequence.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 512
    total = sum(piece.length for piece in pieces)
    assert len(by_sequence) <= total / 512 * 1.01 + 1
    assert pack_documents(none, path, 1).count() == 0


def test_benchmark_matches_survive_edits(spark, none):
    rng = random.Random(11)
    items = [[word(rng) + str(rng.randint(10, 99)) for _ in range(rng.randint(8, 60))] for _ in range(60)]
    texts, expected = [], set()
    for number, item in enumerate(items):
        item = list(item)
        for _ in range(rng.randint(0, allowed_edits(len(item)))):
            at = rng.randrange(len(item))
            rng.choice([lambda: item.pop(at), lambda: item.insert(at, "new"),
                        lambda: item.__setitem__(at, "other")])()
        around = [word(rng) for _ in range(200)]
        texts.append((number, " ".join(around[:90] + item + around[90:])))
        expected.add((number, number))
    clean = [(1000 + n, " ".join(word(rng) for _ in range(300))) for n in range(50)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(texts + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)]
                                      + [(900, None), (901, "short one")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in benchmark_matches(docs, benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    assert benchmark_matches(none, benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_long_benchmark_items_at_the_edit_limit(spark):
    rng = random.Random(12)
    name = lambda: f"w{rng.randrange(10 ** 6)}"
    items = [(n, [name() for _ in range(size)]) for n, size in enumerate([60, 150, 300, 500] * 15)]
    docs = []
    for item, own in items:
        changed = set(rng.sample(range(len(own)), allowed_edits(len(own))))
        edited = [name() if at in changed else word for at, word in enumerate(own)]
        docs.append((item, " ".join([name() for _ in range(50)] + edited + [name() for _ in range(50)])))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(item, " ".join(own)) for item, own in items], "item_id long, text string")).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(item, item) for item, _ in items]


def test_short_benchmark_items_anywhere(spark):
    docs = [(1, "Some words. Who wrote Hamlet?\nmore"), (2, "I know who wrote Hamlet and when"), (3, "who wrote hamlet"),
            (4, "Who wrote\nHamlet"), (5, "Q: Is 2.5 odd? Q: Is 2.5 odd?"), (6, None), (8, "so who"), (9, "wrote Hamlet")]
    items = [(1, "Who wrote Hamlet?"), (2, "Is 2.5 odd?"), (3, "?"), (4, None)]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 2, 5, 0, 3, True), (2, 1, 2, 5, 0, 3, False), (3, 1, 0, 3, 0, 3, True), (4, 1, 0, 3, 0, 3, True),
        (5, 2, 1, 5, 0, 4, True)]


def test_benchmark_matches_against_every_window(spark):
    """Items of 1 to 60 words, edited up to the limit, against an exhaustive edit-distance search."""
    rng = random.Random(21)
    items = [[f"w{rng.randint(0, 400)}" for _ in range(size)] for size in [*range(1, 13), 15, 19, 20, 25, 32, 33, 45, 60] * 3]
    docs = []
    for item in items:
        item = list(item)
        for _ in range(allowed_edits(len(item)) + rng.choice([0, 0, 0, 1])):
            at = rng.randrange(len(item))
            rng.choice([lambda: item.pop(at), lambda: item.insert(at, "new"), lambda: item.__setitem__(at, "other")])()
        around = [f"w{rng.randint(0, 400)}" for _ in range(60)]
        docs.append(around[:25] + item + around[25:])

    def distance(item, text):
        row = [0] * (len(text) + 1)
        for number, word in enumerate(item, 1):
            last, row[0] = row[0], number
            for at, other in enumerate(text, 1):
                last, row[at] = row[at], min(last + (word != other), row[at] + 1, row[at - 1] + 1)
        return min(row)
    expected = {(d, i): distance(item, text) for d, text in enumerate(docs) for i, item in enumerate(items)
                if len(set(item) & set(text)) * 2 >= len(set(item))}
    expected = {pair: edits for pair, edits in expected.items() if edits <= allowed_edits(len(items[pair[1]]))}
    frames = [spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], f"{name} long, text string")
              for texts, name in ((docs, "doc_id"), (items, "item_id"))]
    found = {(row.doc_id, row.item_id): row.edits for row in benchmark_matches(*frames).collect()}
    assert found.items() <= expected.items()
    short = {pair for pair in expected if len(items[pair[1]]) < 8}
    assert short <= found.keys() and len(found) - len(short) >= 0.95 * (len(expected) - len(short))


def test_crc_reads_the_same_bytes(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    frame = spark.createDataFrame([(ids,)], "ids binary")
    assert frame.select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
