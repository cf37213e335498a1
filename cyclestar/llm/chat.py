"""Format conversations for training: turn-aligned windows within a token budget, with a loss mask.

A turn reads ``<turn ROLE>TEXT</turn>``. Inside roles and texts the template's own strings
and the backslash are written as backslash codes, so every formatted text reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens per window, repeated turns included, counted as words and punctuation marks; only a
#: single new turn that is longer exceeds them, in a window of its own.
WINDOW_TOKENS = 768
#: Turns before a window's first new one that it repeats without loss, as far as they fit.
HISTORY_TURNS = 2
#: Share of a window, without the system turn, that new turns may fill; the rest is for history.
NEW_SHARE = 0.75
_OPEN, _CLOSE = "<turn ", "</turn>"
#: Each code and what it stands for; the backslash comes first when escaping, last when reading.
_CODES = {"\\b": "\\", "\\s": _OPEN, "\\e": _CLOSE, "\\g": ">"}


def _escape(text: Column, codes: str) -> Column:
    for code, plain in _CODES.items():
        if code[1] in codes:
            text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that was formatted."""
    for code, plain in reversed(_CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """(conv_id, window, text, repeated, loss_spans): each conversation in windows of whole turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Null roles and texts
    are empty; turns of equal number are ordered by role and text, those without number come
    first. Prefix sums of tokens cut a conversation into blocks that leave room for repeated turns:
    turns within a block share a window, and a turn across a border has its own. A window begins
    with the conversation's system turn and the last ``HISTORY_TURNS`` turns before its own, each
    as far as ``window_tokens`` has room; ``repeated`` counts them. ``loss_spans`` holds (start, length) in characters, from 1, of
    the assistant texts that are new in the window, so each is learned once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    body = _escape(text, "bse")
    head = F.concat(F.lit(_OPEN), _escape(role, "bseg"), F.lit(">"))
    tokens = F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 1
    upto = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    system = F.first(F.when(F.col("role") == "system", F.struct("number", "shown", "tokens")), ignorenulls=True)
    longest = F.coalesce(F.max(F.when(F.col("role") == "system", F.col("tokens"))).over(Window.partitionBy("conv_id")),
                         F.lit(0))
    numbered = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), tokens.alias("tokens"),
                             F.concat(head, body, F.lit(_CLOSE)).alias("shown"),
                             F.length(head).alias("head"), F.length(body).alias("body"))
                     .withColumn("number", F.row_number().over(order))
                     .withColumn("upto", upto)
                     .withColumn("system", system.over(order.rowsBetween(Window.unboundedPreceding, 0)))
                     .withColumn("history", F.collect_list(F.struct("number", "shown", (F.col("upto") - F.col("tokens")).alias("start")))
                                 .over(order.rowsBetween(-HISTORY_TURNS, -1)))
                     .withColumn("room", F.greatest(F.lit(1), F.floor(NEW_SHARE * (window_tokens - F.when(
                         longest <= window_tokens / 2, longest).otherwise(0))))))
    block = F.struct(F.floor((F.col("upto") - F.col("tokens")) / F.col("room")).alias("first"),
                     F.floor((F.col("upto") - 1) / F.col("room")).alias("last"))
    first, end = F.col("turns")[0], F.element_at("turns", -1)["upto"]
    kept = F.filter(F.array(first["system"]), lambda turn: (turn["number"] < first["number"])
                    & (end - first["upto"] + first["tokens"] + turn["tokens"] <= window_tokens))
    taken = F.coalesce(F.get("kept", F.lit(0))["tokens"], F.lit(0))
    history = F.filter(first["history"], lambda turn: (end - turn["start"] + taken <= window_tokens)
                       & ~turn["number"].eqNullSafe(F.get("kept", F.lit(0))["number"]))
    shown = lambda turns: F.transform(turns, lambda turn: F.struct(turn["number"], turn["shown"].alias("shown")))
    before = F.transform(F.array_sort(F.concat(shown("kept"), shown(history))), lambda turn: turn["shown"])
    own = F.transform("turns", lambda turn: turn["shown"])
    prefix = F.length(F.array_join("before", ""))
    spans = F.aggregate(
        "turns", F.struct(prefix.alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, turn: F.struct(
            (state["at"] + F.length(turn["shown"])).alias("at"),
            F.when(turn["role"] == "assistant",
                   F.concat(state["spans"], F.array(F.struct((state["at"] + turn["head"] + 1).alias("start"),
                                                             turn["body"].alias("length")))))
             .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return (numbered.groupBy("conv_id", block.alias("block"))
                    .agg(F.array_sort(F.collect_list(F.struct("number", "role", "shown", "head", "body", "tokens",
                                                              "upto", "system", "history"))).alias("turns"))
                    .withColumn("kept", kept)
                    .withColumn("before", before)
                    .select("conv_id", first["number"].alias("window"),
                            F.array_join(F.concat("before", own), "").alias("text"),
                            F.size("before").alias("repeated"), spans.alias("loss_spans")))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``: the (role, text) pairs that are new in each formatted text."""
    parts = F.split("text", _CLOSE)
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))
    return windows.withColumn("turns", F.transform(new, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(_OPEN) + 1, 1 << 30), ">", 1)).alias("role"),
        unescape(F.substring(part, F.instr(part, ">") + 1, F.length(part))).alias("text"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe, per conversation, what reading the windows gives back.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars
    and loss_sha256 (all text under the loss mask, in order), and formatted_chars.
    """
    learned = F.transform("loss_spans", lambda span: unescape(F.substring("text", span["start"], span["length"])))
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    windows = read_turns(format_conversations(turns)).select(
        "conv_id", F.struct("window", F.array_join(said, "").alias("said"),
                            F.array_join(learned, "").alias("learned")).alias("part"),
        F.size("turns").alias("turns"), F.length("text").alias("chars"))
    ordered = lambda name: F.array_join(F.transform("parts", lambda part: part[name]), "")
    return (windows.groupBy("conv_id")
                   .agg(F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                        F.array_sort(F.collect_list("part")).alias("parts"))
                   .select("conv_id", "n_turns", F.sha2(ordered("said"), 256).alias("turns_sha256"),
                           F.length(ordered("learned")).cast("long").alias("loss_chars"),
                           F.sha2(ordered("learned"), 256).alias("loss_sha256"), "formatted_chars"))
