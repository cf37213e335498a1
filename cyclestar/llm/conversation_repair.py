"""Repair the order of roles in conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. A Viterbi search keeps the cheapest edits for each role that may come last. They
form a tree of back pointers, and as soon as all of them go back to one edit, everything up to it
is certain and leaves the task, so a conversation is never held whole while its repair is clear.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What an edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
COSTS = {"Keep": 0, "Rerole": 1, "Delete": 2, "Insert": 5}
TRUNCATED = 5
#: Most that it costs to go on after one role as after another: two insertions, one system turn less.
_SWITCH = 2 * COSTS["Insert"] + COSTS["Delete"]
#: By the initial of the last role ("": none yet), the initials that may follow.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: By the initial of the last role, the role that a changed or inserted turn gets.
_GIVEN = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_SPACE = " \t\n\x0b\x0c\r"

_TURN = "conv_id long, turn long, role string, text string, fault string, illegal boolean"
_EDIT = f"{_TURN}, step long, edit string, cost long"


def find_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, illegal): each turn's first fault, in order within its task.

    Faults are ``blank`` (white space only), ``duplicate`` (role and text came earlier in the
    conversation) and ``truncated`` (the last character but white space is none of ``.!?``).
    ``illegal`` marks a turn whose role may not follow the one before it. Turns are ordered by
    turn, those without number first, then by role and text. Null roles and texts are empty.
    """
    dealt = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(said == "", "blank").when(F.col("earlier") > 1, "duplicate")
              .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    return (dealt.withColumn("earlier", earlier)
                 .select("conv_id", "turn", "role", "text", fault.alias("fault"),
                         F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
                 .sortWithinPartitions("conv_id", "turn", "role", "text"))


@dataclass(eq=False)
class _Step:
    """A node of the tree: the edits of one turn, and how many live nodes go back to it."""

    before: _Step | None = None
    edits: tuple[dict, ...] = ()
    after: set[_Step] = field(default_factory=set)


@dataclass
class _Survivor:
    """The cheapest edits that end in one role; ``rank`` orders all survivors' edits by their initials."""

    cost: int
    rank: int
    step: _Step


def _edit(kind: str, turn: dict, role: str, cost: int) -> dict:
    return turn | {"edit": kind, "role": role, "cost": cost}


def _choices(turn: dict, last: str) -> Iterator[tuple[str, dict]]:
    """What can become of a turn after the role ``last``, and the last role then."""
    yield last, _edit("Delete", turn, turn["role"], COSTS["Delete"])
    if turn["fault"] in ("blank", "duplicate"):
        return
    extra = TRUNCATED if turn["fault"] == "truncated" else 0
    initial = turn["role"][:1]
    if initial and initial in _FOLLOWS[last]:
        yield initial, _edit("Keep", turn, turn["role"], COSTS["Keep"] + extra)
    yield _GIVEN[last][0], _edit("Rerole", turn, _GIVEN[last], COSTS["Rerole"] + extra)


def repair(turns: Iterable[dict]) -> Iterator[dict]:
    """The cheapest edits of one conversation's ``turns``, each as soon as it is certain.

    Among equally cheap repairs the one whose edits' initials come first in the alphabet is
    taken. All survivors' edits have one initial other than I per turn and end in such a one, so
    none is the beginning of another, and the order of two whole histories stays the same
    whatever follows. Ranks keep that order, so that no history is read again.

    One insertion between two turns is enough: without a pair of them the repair stays valid.
    """
    root = _Step()
    alive = {"": _Survivor(0, 0, root)}
    conv_id = None
    for turn in turns:
        conv_id = turn["conv_id"]
        best: dict[str, tuple] = {}
        for last, survivor in alive.items():
            added = _inserted(conv_id, _GIVEN[last])
            for begun, role in (((), last), ((added,), _GIVEN[last][0])):
                for ends, edit in _choices(turn, role):
                    edits = (*begun, edit)
                    key = (survivor.cost + sum(e["cost"] for e in edits), survivor.rank,
                           "".join(e["edit"][0] for e in edits))
                    if ends not in best or key < best[ends][0]:
                        best[ends] = (key, edits, survivor.step)
        ranks = {key: i for i, key in enumerate(sorted({key[1:] for key, _, _ in best.values()}))}
        tips = [survivor.step for survivor in alive.values()]
        alive = {}
        hopeless = min(key[0] for key, _, _ in best.values()) + _SWITCH
        for last, (key, edits, before) in best.items():
            if key[0] > hopeless:
                continue
            step = _Step(before, edits)
            before.after.add(step)
            alive[last] = _Survivor(key[0], ranks[key[1:]], step)
        for tip in tips:
            _forget(tip)
        while len(root.after) == 1:
            root = root.after.pop()
            root.before = None
            yield from root.edits
            root.edits = ()
    # A last user turn gets an answer; a lone system turn is never cheaper than its removal.
    ends = [(alive[last].cost + cost, alive[last].rank, last)
            for last, cost in (("", 0), ("a", 0), ("u", COSTS["Insert"])) if last in alive]
    last = min(ends)[2]
    rest, step = [], alive[last].step
    while step is not None:
        rest.append(step.edits)
        step = step.before
    for edits in reversed(rest):
        yield from edits
    if last == "u":
        yield _inserted(conv_id, "assistant")


def _inserted(conv_id: int | None, role: str) -> dict:
    return _edit("Insert", {"conv_id": conv_id, "turn": None, "text": "", "fault": None, "illegal": False}, role,
                 COSTS["Insert"])


def _forget(step: _Step) -> None:
    """Remove a node that no survivor goes back to, and those before it that are left without one."""
    while not step.after and step.before is not None:
        step.before.after.discard(step)
        step = step.before


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, in order by ``step`` (from 0).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns conv_id, step,
    edit (Keep, Rerole, Delete or Insert), turn, role and text (after the edit; of a deleted turn,
    as they were), fault and illegal (see ``find_faults``) and cost. Blank and duplicate turns are
    always deleted. Roles count by their first letter (s, u or a). Inserted turns have no turn
    number and an empty text. The repaired conversation is all rows but the deleted ones. Turns
    without conv_id are one conversation.
    """
    schema = to_arrow_schema(StructType.fromDDL(_EDIT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        ready = []
        row = next(rows, None)
        while row is not None:
            conv_id, following = row["conv_id"], []

            def conversation(row: dict | None = row) -> Iterator[dict]:
                while row is not None and row["conv_id"] == conv_id:
                    yield row
                    row = next(rows, None)
                following.append(row)

            for step, edit in enumerate(repair(conversation())):
                ready.append(edit | {"step": step})
                if len(ready) == 1 << 10:
                    yield pa.RecordBatch.from_pylist(ready, schema=schema)
                    ready = []
            row = following[0]
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema=schema)

    return find_faults(turns).mapInArrow(run, _EDIT)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what its repair costs, and the repair in short.

    Returns conv_id, gaps (numbers missing between the first and last turn), blank, duplicate,
    truncated, illegal, cost, audit (the edits' initials in order) and repaired_sha256 (of
    ``role:text`` of each repaired turn, joined by newlines).
    """
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    stays = F.filter("edits", lambda edit: edit["initial"] != "D")
    numbers = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    return (repair_conversations(turns).groupBy("conv_id")
            .agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"),
                 count("truncated"), F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                 F.sort_array(F.collect_list(F.struct(
                     "step", F.substring("edit", 1, 1).alias("initial"),
                     F.when(F.col("edit") != "Delete", F.concat("role", F.lit(":"), "text")).alias("said")))).alias("edits"))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                    F.array_join(F.transform("edits", lambda edit: edit["initial"]), "").alias("audit"),
                    F.sha2(F.array_join(F.transform(stays, lambda edit: edit["said"]), "\n"), 256).alias("repaired_sha256")))
