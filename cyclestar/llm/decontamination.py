"""Find benchmark items in documents, exact or edited, by embedding edit distance into keys.

An item's words and a document window of the item's size each take the same random walks:
at every step the walk writes down its word and stays or moves on by a coin that depends on
step and word. Walks over similar sequences soon agree again after an edit, so edit distance
becomes a Hamming distance, and keys of a few sampled steps meet for similar windows. An exact
edit distance then decides.

Keys of long windows rarely survive many edits, so items are embedded in parts of at most
``PART_WORDS`` words. At least one part has no larger share of edits than the whole item. For each
part size the walks are repeated until their keys meet in ``RECALL`` of cases even at the most
edits allowed.

An edit changes at most ``SEED_WORDS`` of an item's short runs of words, so a window within the
allowed edits shares a known number of runs with the benchmark. Only windows that do are
embedded; nothing within the allowed distance is lost by it. Items too short for such runs are
cut into one piece more than the edits allowed: one piece is intact, and it is looked up as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestar.llm.gathering import release_memory
from cyclestar.llm.textgrams import NOT_ALPHANUMERIC, Words, chunks, mix, ngrams, text_buffer, words

SIMILARITY = 0.8
#: Shorter items are often common phrases, which a caller may want to judge by ``whole``.
MIN_ITEM_WORDS = 8
SENTENCE_ENDS = b"\n\r.!?:;"
SEED_WORDS = 3
PART_WORDS = 32
MOST_WALKS, KEYS_PER_WALK, STEPS_PER_KEY = 24, 6, 3
#: Share of parts that must be found at the most edits allowed; walks are tried out on ``TRIALS`` parts.
RECALL, TRIALS = 0.97, 500
#: Window sizes grow by this factor; a part uses the nearest.
SIZE_GROWTH = 1.15
#: Items that are sent to the executors at once; a larger benchmark takes several scans.
ITEMS_PER_SCAN = 20_000
SEED_BITS = 22
WINDOWS_AT_ONCE = 20_000


def allowed_edits(size: int) -> int:
    return int((1 - SIMILARITY) * size + 1e-9)


def window_keys(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int, walks: int) -> np.ndarray:
    """Keys, one column each, of the windows of ``size`` words at ``starts``, cut at ``stops``."""
    rng = np.random.default_rng(size)
    picks = rng.integers(0, 3 * size // 2, (MOST_WALKS, KEYS_PER_WALK, STEPS_PER_KEY))
    stops = np.minimum(stops, starts + size)
    keys = np.empty((len(starts), walks * KEYS_PER_WALK), np.uint64)
    for walk in range(walks):
        trace = np.zeros((picks[walk].max() + 1, len(starts)), np.uint64)
        at = starts.copy()
        for step in range(len(trace)):
            word = np.where(at < stops, values[np.minimum(at, len(values) - 1)], np.uint64(0))
            trace[step] = word
            at += (mix(word + np.uint64(walk << 20 | step)) & np.uint64(1)).astype(np.int64)
        for number, chosen in enumerate(picks[walk]):
            key = np.full(len(starts), np.uint64(size << 8 | walk * KEYS_PER_WALK + number))
            for step in np.sort(chosen):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + trace[step])
            keys[:, walk * KEYS_PER_WALK + number] = key
    return keys


@lru_cache(maxsize=None)
def walks_needed(words_in_part: int, size: int) -> int:
    """Walks after which ``RECALL`` of random parts share a key with their most edited versions."""
    rng = np.random.default_rng(words_in_part)
    parts = [rng.integers(1 << 60, size=words_in_part) for _ in range(TRIALS)]
    edited = []
    for part in parts:
        for _ in range(allowed_edits(words_in_part)):
            at, new = rng.integers(len(part)), rng.integers(1 << 60)
            part = [np.insert(part, at, new), np.delete(part, at), np.append(np.append(part[:at], new), part[at + 1:])][
                rng.integers(3)]
        edited.append(part)
    keys = []
    for values in (parts, edited):
        stops = np.cumsum([len(value) for value in values])
        starts = np.append(0, stops[:-1])
        keys.append(window_keys(np.concatenate(values).astype(np.uint64), starts, stops, size, MOST_WALKS))
    met = (keys[0] == keys[1]).reshape(TRIALS, MOST_WALKS, KEYS_PER_WALK).any(2)
    enough = np.logical_or.accumulate(met, axis=1).mean(0) >= RECALL
    return int(np.argmax(enough)) + 1 if enough.any() else MOST_WALKS


def edit_distances(item: np.ndarray, text: np.ndarray, anywhere: bool = True) -> np.ndarray:
    """Least word edits between ``item`` and a piece of ``text`` that ends before each position.

    The piece may begin ``anywhere``, or else begins at the text's start.
    """
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64) if anywhere else places.copy()
    for number, word in enumerate(item, 1):
        below = np.append(number, np.minimum(row[:-1] + (text != word), row[1:] + 1))
        row = np.minimum.accumulate(below - places) + places
    return row


class Benchmark:
    """Items as word hashes, with their seeds and window keys."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        found = words(pa.array(texts, pa.string()), lower=True, gaps=NOT_ALPHANUMERIC)
        self.items = [(item, found.hashes[a:b]) for item, a, b in zip(ids, found.first, found.first[1:]) if b > a]
        #: Pieces of short items by size: sorted hashes, and the (item number, place in the item) of each.
        self.pieces: dict[int, tuple[np.ndarray, list[tuple[int, int]]]] = {}
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            if len(item) < MIN_ITEM_WORDS:
                first = 0
                for value in np.array_split(item, allowed_edits(len(item)) + 1):
                    alone = Words(value, np.array([0, len(value)]), value, value)
                    pieces.setdefault(len(value), []).append((int(ngrams(alone, len(value))[0][0]), number, first))
                    first += len(value)
        for size, owned in pieces.items():
            owned.sort()
            self.pieces[size] = np.array([key for key, *_ in owned], np.uint64), [place for _, *place in owned]
        self.seeds = np.zeros(1 << SEED_BITS, bool)
        self.seeds[ngrams(found, SEED_WORDS)[0] >> np.uint64(64 - SEED_BITS)] = True
        #: (item number, place in the item, words) of each part.
        self.parts: list[tuple[int, int, np.ndarray]] = []
        groups: dict[int, list[int]] = {}
        for number, (_, item) in enumerate(self.items):
            if len(item) < MIN_ITEM_WORDS:
                continue
            first = 0
            for value in np.array_split(item, -(-len(item) // PART_WORDS)):
                size = round(SIZE_GROWTH ** round(np.log(len(value)) / np.log(SIZE_GROWTH)))
                groups.setdefault(size, []).append(len(self.parts))
                self.parts.append((number, first, value))
                first += len(value)
        self.tables = []
        for size, members in groups.items():
            lengths = np.array([len(self.parts[part][2]) for part in members])
            firsts = np.cumsum(lengths) - lengths
            walks = max(walks_needed(n, size) for n in set(lengths.tolist()))
            keys = window_keys(np.concatenate([self.parts[part][2] for part in members]),
                               firsts, firsts + lengths, size, walks).reshape(-1)
            owner = np.repeat(members, walks * KEYS_PER_WALK)
            order = np.argsort(keys, kind="stable")
            runs = min(n - SEED_WORDS + 1 - SEED_WORDS * allowed_edits(n) for n in lengths.tolist())
            reach = max(lengths.max() - size, 0) + allowed_edits(int(lengths.max()))
            self.tables.append((size, walks, max(runs, 1), int(reach), keys[order], owner[order]))

    def candidates(self, found: Words, seeds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Places to compare: (row, item number) to the range of words where their keys meet."""
        places = self.intact_pieces(found)
        cuts = np.searchsorted(seeds, found.first)
        for size, walks, runs, reach, keys, owner in self.tables:
            starts, rows = [], []
            for row in np.flatnonzero(np.diff(cuts) >= runs).tolist():
                own = seeds[cuts[row]:cuts[row + 1]]
                every = np.arange(found.first[row], found.first[row + 1])
                held = np.searchsorted(own, every + size + reach) - np.searchsorted(own, every - reach)
                starts.append(every[held >= runs])
                rows.append(np.full(len(starts[-1]), row))
            if not starts:
                continue
            starts, rows = np.concatenate(starts), np.concatenate(rows)
            for part in range(0, len(starts), WINDOWS_AT_ONCE):
                at, row = starts[part:part + WINDOWS_AT_ONCE], rows[part:part + WINDOWS_AT_ONCE]
                own = window_keys(found.hashes, at, found.first[row + 1], size, walks)
                low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                for window, key in zip(*np.nonzero(high > low)):
                    place = int(at[window])
                    for owned in set(owner[low[window, key]:high[window, key]].tolist()):
                        number, offset, _ = self.parts[owned]
                        pair, begin = (int(row[window]), number), place - offset
                        end = begin + max(len(self.items[number][1]), offset + size)
                        first, last = places.get(pair, (begin, end))
                        places[pair] = min(first, begin), max(last, end)
        return places

    def intact_pieces(self, found: Words) -> dict[tuple[int, int], tuple[int, int]]:
        """As ``candidates``, for short items: from the first to the last place of any of their pieces."""
        places: dict[tuple[int, int], tuple[int, int]] = {}
        for size, (keys, owners) in self.pieces.items():
            hashes, at = ngrams(found, size)
            low, high = np.searchsorted(keys, hashes, "left"), np.searchsorted(keys, hashes, "right")
            at, low, high = (values[high > low] for values in (at, low, high))
            row = np.searchsorted(found.first, at, "right") - 1
            for order in (1, -1):
                _, ends = np.unique((row * len(keys) + low)[::order], return_index=True)
                for hit in (np.arange(len(at))[::order][ends]).tolist():
                    for number, offset in owners[low[hit]:high[hit]]:
                        begin = int(at[hit]) - offset
                        end = begin + len(self.items[number][1])
                        pair = int(row[hit]), number
                        first, last = places.get(pair, (begin, end))
                        places[pair] = min(first, begin), max(last, end)
        return places

    def matches(self, found: Words, seeds: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(row, item_id, start, end, edits, item_words) of each item's closest occurrence within the distance."""
        for (row, number), (first, last) in self.candidates(found, seeds).items():
            item_id, item = self.items[number]
            begin = int(found.first[row])
            first = max(begin, first - len(item))
            text = found.hashes[first:min(int(found.first[row + 1]), last + len(item))]
            distances = edit_distances(item, text)
            end = int(np.argmin(distances))
            if distances[end] <= allowed_edits(len(item)):
                back = edit_distances(item[::-1], text[:end][::-1], anywhere=False)
                yield (row, item_id, first - begin + end - int(np.argmin(back)), first - begin + end,
                       int(distances[end]), len(item))


def fills_sentences(texts: pa.Array, found: Words, row: int, start: int, end: int) -> bool:
    """Whether words ``start`` to ``end`` of a row begin and end with a line or sentence."""
    raw, first = text_buffer(texts)[0], int(found.first[row])
    marks = np.frombuffer(SENTENCE_ENDS, np.uint8)

    def parted(word: int) -> bool:
        return (word in (first, int(found.first[row + 1]))
                or bool(np.isin(raw[found.end[word - 1]:found.start[word]], marks).any()))
    return parted(first + start) and parted(first + end)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, start_word, end_word, edits, item_words, whole.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Words are runs of letters and digits, with A-Z as a-z. An item is found where a run of
    words differs from it by at most a fifth of the item's words inserted, dropped or
    changed; each item is reported once per document, at its closest place. ``item_words``
    is the item's length, and ``whole`` says whether the place is made of whole lines or
    sentences: a short item within a sentence may be a common phrase. Null texts match nothing.
    Reads the benchmark immediately.
    """
    def search(shared):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                rows = []
                for start, stop in chunks(batch["text"]):
                    texts = batch["text"].slice(start, stop - start)
                    found = words(texts, lower=True, gaps=NOT_ALPHANUMERIC)
                    hashes, at = ngrams(found, SEED_WORDS)
                    seeds = at[items.seeds[hashes >> np.uint64(64 - SEED_BITS)]]
                    rows += [(batch["doc_id"][start + row].as_py(), *match, fills_sentences(texts, found, row, *match[1:3]))
                             for row, *match in items.matches(found, seeds)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(column, pa.int64()) for column in list(zip(*rows))[:-1]), pa.array([row[-1] for row in rows])],
                        ["doc_id", "item_id", "start_word", "end_word", "edits", "item_words", "whole"])
            release_memory()
        return find

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    context = docs.sparkSession.sparkContext
    results, ids, texts = [], [], []

    def scan() -> None:
        results.append(docs.mapInArrow(search(context.broadcast(Benchmark(ids, texts))),
                                       "doc_id long, item_id long, start_word long, end_word long, edits long, "
                                       "item_words long, whole boolean"))
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == ITEMS_PER_SCAN:
            scan()
            ids, texts = [], []
    if ids or not results:
        scan()
    return reduce(DataFrame.unionAll, results)
