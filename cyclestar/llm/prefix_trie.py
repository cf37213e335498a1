"""The trie of conversation openings: what conversations share turn by turn, and what sharing saves.

Conversations are sorted by their turns' digests, so those with a common opening are neighbours.
A block of neighbours is joined by union-find along its longest common openings first; each merge
gives a branching node. What lies on the openings of a block's first and last conversation may go
on in the next block, so a block hands on these two paths alone, and they are joined in the same
way, in ever fewer blocks, until one block is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclestar.config import materialize

#: Bytes of a turn's digest; a conversation's key is its turns' digests in order.
WIDTH = 16
#: Conversations, and turns, of a block.
BLOCK, BLOCK_TURNS = 1 << 14, 1 << 20
#: Conversation ids in one piece of text on their way to a digest.
_IDS = 1 << 16
_NOBODY = sha256(b"").hexdigest()

_COUNTS = "n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long, ends string"
_PARTS = (f"kind string, block long, depth int, {_COUNTS}, parent_conv_id long, node binary, above binary, "
          f"key binary, chars array<int>, own array<struct<depth int, {_COUNTS}>>")


@dataclass
class Node:
    """Counts of a node; ``ends`` is None while the ids of who ends here are still being joined."""

    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: str | None = _NOBODY

    def add(self, other: Node) -> None:
        """Take in another part of the same node."""
        self.n_convs += other.n_convs
        self.meet(other.conv_id)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends = other.ends if self.ends == _NOBODY else self.ends if other.ends == _NOBODY else None

    def meet(self, conv_id: int | None) -> None:
        if self.conv_id is None or conv_id is not None and conv_id < self.conv_id:
            self.conv_id = conv_id


@dataclass
class Path:
    """A conversation's turns, and by depth the counts that belong to the nodes along them."""

    key: bytes
    chars: list[int]
    own: dict[int, Node]


@dataclass
class _Group:
    """Neighbours joined so far: their topmost node, its children's rows, counts further up."""

    depth: int
    top: Node
    own: dict[int, Node]
    path: Path
    first: bool
    last: bool
    children: list[dict] = field(default_factory=list)


def _shared_turns(one: bytes, other: bytes) -> int:
    at, end = 0, min(len(one), len(other))
    while at < end and one[at:at + WIDTH] == other[at:at + WIDTH]:
        at += WIDTH
    return at // WIDTH


def _name(key: bytes, depth: int) -> bytes:
    """What names a node in all blocks."""
    return sha256(key[:depth * WIDTH]).digest()


def join_block(paths: list[Path], whole: bool, named: bool) -> tuple[list[dict], list[Path]]:
    """The finished nodes of neighbouring ``paths``, and the paths that go on in other blocks.

    ``whole`` says that there are no other blocks. Finished nodes are ``named`` if others may ask
    for them. The parent of a node that goes on is given by name, as ``above``.
    """
    rows: list[dict] = []
    going_on = {True: {}, False: {}}
    leader = list(range(len(paths)))
    groups = [_Group(len(path.key) // WIDTH, path.own.pop(len(path.key) // WIDTH, None) or Node(), path.own, path,
                     i == 0, i == len(paths) - 1) for i, path in enumerate(paths)]

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def finish(group: _Group) -> None:
        """Close the group's top node, or hand it on, and go up to its parent."""
        top, depth = group.top, group.depth
        above = group.own.pop(depth - 1, None) or Node()
        if (group.first or group.last) and not whole:
            going_on[group.first][depth] = top
            name = _name(group.path.key, depth) if group.children else None
            for row in group.children:
                row["above"] = name
            children = []
        else:
            saved = top.saved_tokens + ((top.n_convs - 1) * group.path.chars[depth - 1] if depth else 0)
            row = {"kind": "node", "depth": depth, "n_convs": top.n_convs, "conv_id": top.conv_id,
                   "n_children": top.n_children, "n_leaves": top.n_leaves or 1, "saved_tokens": saved,
                   "ends": top.ends,
                   "node": _name(group.path.key, depth) if named or top.ends is None else None}
            rows.append(row)
            for child in group.children:
                child["parent_conv_id"] = top.conv_id
            above.n_convs += top.n_convs
            above.meet(top.conv_id)
            above.n_children += 1
            above.n_leaves += row["n_leaves"]
            above.saved_tokens += saved
            children = [row]
        group.depth, group.top, group.children = depth - 1, above, children

    shared = [_shared_turns(one.key, other.key) for one, other in zip(paths, paths[1:])]
    for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
        pair = [find(i), find(i + 1)]
        for at in pair:
            while groups[at].depth > shared[i]:
                finish(groups[at])
        small, large = sorted(pair, key=lambda at: len(groups[at].own) + len(groups[at].children))
        one, other = groups[small], groups[large]
        leader[small] = large
        other.top.add(one.top)
        other.children += one.children
        for depth, counts in one.own.items():
            other.own.setdefault(depth, Node()).add(counts)
        other.first, other.last = other.first or one.first, other.last or one.last
    group = groups[find(0)]
    while group.depth >= 0:
        finish(group)
    if whole:
        return rows, []
    ends = [(paths[0], going_on[True]), (paths[-1], going_on[False])][:len(paths)]
    return rows, [Path(path.key, path.chars, own) for path, own in ends]


def _conversations(rows: Iterator[dict], ids: list[dict]) -> Iterator[Path]:
    """One path for all equal conversations in a row.

    ``ids`` receives the ids of those that may go on in another task or are too many to hold.
    """
    key, first = None, True
    for row in rows:
        if row["key"] != key:
            if key is not None:
                yield finish_run(key, chars, least, count, members, ids, first or count > len(members))
                first = False
            key, chars, least, count, members = row["key"], row["chars"], row["conv_id"], 0, []
        if len(members) == _IDS:
            ids.append(_id_text(key, members))
            members = []
        members.append(row["conv_id"])
        count += 1
    if key is not None:
        yield finish_run(key, chars, least, count, members, ids, True)


def finish_run(key: bytes, chars: list[int], least: int, count: int, members: list[int], ids: list[dict],
               unfinished: bool) -> Path:
    if unfinished:
        ids.append(_id_text(key, members))
        ends = None
    else:
        ends = sha256(",".join(map(str, members)).encode()).hexdigest()
    return Path(key, chars, {len(key) // WIDTH: Node(count, least, ends=ends)})


def _id_text(key: bytes, members: list[int]) -> dict:
    return {"kind": "ids", "node": sha256(key).digest(), "conv_id": members[0], "ends": ",".join(map(str, members))}


def _handed_on(rows: Iterator[dict], ids: list[dict]) -> Iterator[Path]:
    for row in rows:
        yield Path(row["key"], row["chars"], {own.pop("depth"): Node(**own) for own in row["own"]})


def _blocks(paths: Iterable[Path], block: int) -> Iterator[list[Path]]:
    now, turns = [], 0
    for path in paths:
        now.append(path)
        turns += len(path.chars)
        if len(now) >= block or turns >= BLOCK_TURNS and len(now) > 16:
            yield now
            now, turns = [], 0
    if now:
        yield now


def _join(paths: DataFrame, level: int, block: int, whole: bool) -> DataFrame:
    """Join sorted conversations (level 0) or handed-on paths block by block."""
    schema = to_arrow_schema(StructType.fromDDL(_PARTS))
    limit = 1 << 62 if whole else block
    read = _handed_on if level else _conversations

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[dict] = []
        number = (level << 56) + (TaskContext.get().partitionId() << 28)
        rows = (row for batch in batches for row in batch.to_pylist())
        for members in _blocks(read(rows, ids), limit):
            number += 1
            nodes, on = join_block(members, whole, level > 0)
            for node in nodes:
                node["block"] = number
            parts = nodes + [{"kind": "path", "key": path.key, "chars": path.chars,
                              "own": [{"depth": depth, **vars(node)} for depth, node in path.own.items()]}
                             for path in on]
            for at in range(0, len(parts), 1 << 13):
                yield pa.RecordBatch.from_pylist(parts[at:at + (1 << 13)], schema=schema)
            if ids:
                yield pa.RecordBatch.from_pylist(ids, schema=schema)
                ids.clear()
        if ids:
            yield pa.RecordBatch.from_pylist(ids, schema=schema)

    return materialize(paths.mapInArrow(run, _PARTS))


def _digest_ids(ids: DataFrame) -> DataFrame:
    """(node, digest) of comma-joined ids whose pieces lie in several rows; one piece is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            for node, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if node != now:
                    if now:
                        yield pa.RecordBatch.from_pylist([{"node": now, "digest": digest.hexdigest()}])
                    now, digest = node, sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
        if now:
            yield pa.RecordBatch.from_pylist([{"node": now, "digest": digest.hexdigest()}])

    return (ids.select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
               .mapInArrow(run, "node binary, digest string"))


def turn_digest(turn: Column) -> Column:
    """Hexadecimal digest of a turn's role and text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    ``conversations`` has conv_id, unique, and turns, an array of (role, text) in order; null
    roles and texts are empty, a null array has no turns, and rows without conv_id are left out.
    A node is named by its smallest conversation and its depth: its last turn is turn ``depth``
    of ``conv_id``. Returns conv_id, depth, parent_conv_id (null at the root), n_convs (that
    begin so), n_children, n_leaves (ends of branches below it), saved_tokens (characters that
    storing each turn below it once saves, its own last turn included) and ends_sha256 (of the
    comma-joined ids of the conversations that have no further turn). An empty table has no nodes.

    A conversation is one row and is held whole; equal ones may be any number.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    sequences = materialize(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, turn_digest), "")).alias("key"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0))).alias("chars")))
    level = _join(sequences.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"), 0, block, False)
    levels = [level]
    while True:
        paths = level.where("kind = 'path'").select("key", "chars", "own")
        size = paths.agg(F.count("*").alias("paths"), F.sum(F.size("chars")).alias("turns")).first()
        whole = size.paths <= block and (size.paths <= 16 or size.turns <= BLOCK_TURNS)
        paths = paths.repartition(1) if whole else paths.repartitionByRange(size.paths // (4 * block) + 1, "key")
        level = _join(paths.sortWithinPartitions("key"), len(levels), block, whole)
        levels.append(level)
        if whole:
            break
    parts = levels[0]
    for later in levels[1:]:
        parts = parts.unionAll(later)
    nodes = parts.where("kind = 'node'")
    # Names that a block asks for are looked up once per block, so no parent meets all its children's rows.
    asked = nodes.where("above is not null")
    answers = (asked.select("block", "above").distinct()
                    .join(nodes.where("node is not null").select(F.col("node").alias("above"),
                                                                 F.col("conv_id").alias("found")), "above"))
    nodes = nodes.where("above is null").unionByName(
        asked.drop("parent_conv_id").join(answers, ["block", "above"]).withColumnRenamed("found", "parent_conv_id"))
    ended = (nodes.where("ends is null").join(_digest_ids(parts.where("kind = 'ids'")), "node")
                  .withColumn("ends", F.col("digest")).drop("digest"))
    return nodes.where("ends is not null").unionByName(ended).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.col("ends").alias("ends_sha256"))
