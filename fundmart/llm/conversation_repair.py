"""Mending chats whose turns are missing, repeated, empty or in the wrong role.

A chat for training is an optional system turn, then pairs of a user and an
assistant turn. A generalised LR parser reads the turns with this grammar:

    chat: nothing | talk | system talk      talk: pair | talk pair      pair: user assistant

At each turn it follows every edit at once: keep, delete, give another role, or
insert an empty turn before or after. After its reductions a stack is one of
four, so the branches form a graph of at most four tops; those that end in the
same top are merged, and the one with the least (cost, edits) stays.

A chat may be too long for one task. Turns are therefore sorted over the whole
cluster and cut into runs; each run is parsed from all four tops, and a chat's
runs, a few short strings, are joined in order. Only the mended texts of one
chat stream through one task, as they are wanted in order; nothing gathers there.

Null texts and roles count as empty, a null turn number sorts first, and null is a
chat number like any other. Turns with the same number are taken in the order of
role and text digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fundmart.llm.common import column

KEEP, REROLE, INSERT, DELETE = "KRID"
COST = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
CUT_OFF = 1  # added for a turn that stays although it ends in mid-sentence

# Tops of the parser's stack: nothing read, a system turn, a user turn, one pair or more.
START, SYSTEM, ASKED, TALK = range(4)
# Top and role -> next top; an assistant turn completes a pair and is reduced to a talk at once.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): TALK, (TALK, "u"): ASKED}
ACCEPTED = (START, TALK)
LEGAL = {"su", "ua", "au"}

RUN = 2000  # turns parsed together
SPACE = " \t\n\x0b\f\r"

Tops = dict[int, tuple[int, str]]  # top -> least (cost, edits)

LONGS = ("part", "n_blank", "n_duplicate", "n_truncated", "n_illegal", "n_numbers", "first_turn", "last_turn")
PATH = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
CHAT = ("chat", pa.int64())
RUNS = pa.schema([CHAT, *[(c, pa.int64()) for c in LONGS], ("first_role", pa.string()), ("last_role", pa.string()), ("paths", pa.list_(PATH))])
FOUND = pa.schema([*[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
TURNS = pa.schema([CHAT, ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
DIGESTS = pa.schema([CHAT, *FOUND, ("repaired_sha256", pa.string())])


def _merge(tops: Tops, top: int | None, cost: int, edits: str) -> bool:
    """Add a branch to the graph; of two that share a top the lesser stays."""
    if top is None or (top in tops and tops[top] <= (cost, edits)):
        return False
    tops[top] = cost, edits
    return True


def _with_inserts(tops: Tops) -> Tops:
    """The tops, and those that inserted turns lead to."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, edits = tops[top]
        for role in "ua":
            after = SHIFT.get((top, role))
            if _merge(tops, after, cost + COST[INSERT], edits + INSERT):
                waiting.append(after)
    return tops


def _parse(tops: Tops, turns: str) -> Tops:
    """Read turns, two characters each: the role's initial and the fault."""
    for role, fault in zip(turns[::2], turns[1::2]):
        after: Tops = {}
        extra = CUT_OFF if fault == "t" else 0
        for top, (cost, edits) in tops.items():
            _merge(after, top, cost + COST[DELETE], edits + DELETE)
            if fault in "bd":
                continue
            _merge(after, SHIFT.get((top, role)), cost + COST[KEEP] + extra, edits + KEEP)
            for other in "ua":
                _merge(after, SHIFT.get((top, other)), cost + COST[REROLE] + extra, edits + REROLE)
        tops = _with_inserts(after)
    return tops


@lru_cache(maxsize=20_000)
def _paths(turns: str) -> list[dict]:
    """The least branch from every top to every top over a run of turns."""
    return [
        {"start": start, "end": end, "cost": cost, "edits": edits}
        for start in range(4)
        for end, (cost, edits) in _parse({start: (0, "")}, turns).items()
    ]


def _run(part: int, numbers: list[int | None], turns: str) -> dict:
    """What joining needs to know of a run of turns."""
    roles, faults = turns[::2], turns[1::2]
    known = [n for n in numbers if n is not None]
    return {
        "part": part,
        "n_blank": faults.count("b"), "n_duplicate": faults.count("d"), "n_truncated": faults.count("t"),
        "n_illegal": sum(pair not in LEGAL for pair in map("".join, zip(roles, roles[1:]))),
        "n_numbers": len(set(known)),
        "first_turn": known[0] if known else None, "last_turn": known[-1] if known else None,
        "first_role": roles[0], "last_role": roles[-1],
        "paths": _paths(turns),
    }


def _joined(runs: list[dict]) -> dict:
    """The counts and the cheapest edits of a whole chat, from its runs in order."""
    tops = _with_inserts({START: (0, "")})
    numbers, first, last, illegal, role = 0, None, None, 0, None
    for run in runs:
        after: Tops = {}
        for path in run["paths"]:
            if path["start"] in tops:
                cost, edits = tops[path["start"]]
                _merge(after, path["end"], cost + path["cost"], edits + path["edits"])
        tops = after
        illegal += run["n_illegal"] + (role is not None and role + run["first_role"] not in LEGAL)
        role = run["last_role"]
        if run["first_turn"] is not None:
            numbers += run["n_numbers"] - (run["first_turn"] == last)
            first, last = run["first_turn"] if first is None else first, run["last_turn"]
    cost, edits = min(tops[top] for top in ACCEPTED if top in tops)
    return {
        "gaps": last - first + 1 - numbers if numbers else 0,
        **{name: sum(run[f"n_{name}"] for run in runs) for name in ("blank", "duplicate", "truncated")},
        "illegal": illegal, "cost": cost, "audit": edits,
    }


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse sorted turns, run by run; a chat's last run may go on in the next task."""
    part = TaskContext.get().partitionId() << 32
    chat, numbers, turns, found = None, [], [], []
    for batch in batches:
        for next_chat, number, turn in zip(*(batch.column(c).to_pylist() for c in ("chat", "turn", "sign"))):
            if numbers and (next_chat != chat or len(numbers) == RUN):
                found.append({"chat": chat, **_run(part, numbers, "".join(turns))})
                part, numbers, turns = part + 1, [], []
            chat = next_chat
            numbers.append(number)
            turns.append(turn)
        yield pa.RecordBatch.from_pylist(found, RUNS)
        found = []
    if numbers:
        found.append({"chat": chat, **_run(part, numbers, "".join(turns))})
        yield pa.RecordBatch.from_pylist(found, RUNS)


def _turns(rows: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(chat, turn, role, text, digest) under fixed names."""
    return rows.select(
        column(chat_col).cast("long").alias("chat"),
        column(turn_col).cast("long").alias("turn"),
        F.coalesce(column(role_col), F.lit("")).alias("role"),
        F.coalesce(column(text_col), F.lit("")).alias("text"),
    ).withColumn("digest", F.md5(F.col("text").cast("binary")))


def audit_chats(rows: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per chat: its faults, and the cheapest edits that mend it.

    Returns (chat, found), where found holds gaps in the turn numbers, blank,
    duplicate and truncated turns (a turn counts once, in this order), illegal
    neighbours, the cost and the audit: one letter for each edit. Texts do
    not leave their task.
    """
    stripped = F.rtrim("text", F.lit(SPACE))
    copies = Window.partitionBy("chat", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("empty"), "b").when(F.col("copy") > 1, "d").when(F.col("ended"), "-").otherwise("t")
    )
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    signs = (
        _turns(rows, chat_col, turn_col, role_col, text_col)
        .select("chat", "turn", "role", "digest", (stripped == "").alias("empty"), F.substring(stripped, -1, 1).isin(".", "!", "?").alias("ended"))
        .withColumn("copy", F.row_number().over(copies))
        .withColumn("sign", F.concat(initial, fault))
    )
    order = [F.col(c).asc_nulls_first() for c in ("chat", "turn", "role", "digest", "copy")]
    runs = signs.repartitionByRange(*order).sortWithinPartitions(*order).select("chat", "turn", "sign").mapInArrow(_runs, from_arrow_schema(RUNS))
    parts = runs.groupBy("chat").agg(F.sort_array(F.collect_list(F.struct(*[c for c in runs.columns if c != "chat"]))).alias("runs"))
    joined = F.arrow_udf(lambda column: pa.array([_joined(r) for r in column.to_pylist()], pa.struct(FOUND)), from_arrow_schema(FOUND))
    return parts.select("chat", joined("runs").alias("found"))


def _mended(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Carry out the edits of one chat: (edit, role, text) of every turn that is left."""
    turns, last = iter(turns), ""
    for edit in edits:
        role, text = next(turns) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last.startswith("u") else "user"
        last = role
        yield edit, role, text


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict, Iterator[tuple[str, str, str]]]]:
    """Sorted rows as chats, each with what was found and its mended turns, to be read in order."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("chat", "found", "role", "text"))))
    for chat, found, _, _ in rows:
        mended = _mended(found["audit"], ((role, text) for _, _, role, text in rows))
        yield chat, found, mended
        for _ in mended:  # what the reader left
            pass


def _with_edits(rows: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every chat's turns in order behind a row that holds what was found."""
    turns = _turns(rows, chat_col, turn_col, role_col, text_col).withColumn("found", F.lit(None).cast(from_arrow_schema(FOUND)))
    heads = audit_chats(rows, chat_col, turn_col, role_col, text_col)
    order = ["chat", F.col("found").isNull(), F.col("turn").asc_nulls_first(), "role", "digest"]
    both = turns.unionByName(heads, allowMissingColumns=True)
    return both.repartition("chat").sortWithinPartitions(*order).select("chat", "found", "role", "text")


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for chat, _, turns in _chats(batches):
        for place, (edit, role, text) in enumerate(turns):
            rows.append({"chat": chat, "place": place, "role": role, "text": text, "edit": edit})
            if len(rows) == RUN:
                yield pa.RecordBatch.from_pylist(rows, TURNS)
                rows = []
    yield pa.RecordBatch.from_pylist(rows, TURNS)


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for chat, found, turns in _chats(batches):
        digest, mark = sha256(), ""
        for _, role, text in turns:
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
        rows.append({"chat": chat, **found, "repaired_sha256": digest.hexdigest()})
        if len(rows) == RUN:
            yield pa.RecordBatch.from_pylist(rows, DIGESTS)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, DIGESTS)


def repair_chats(rows: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The mended turns: (chat, place, role, text, edit), places counted from 0. Chats of which nothing is left have no row."""
    edited = _with_edits(rows, chat_col, turn_col, role_col, text_col)
    return edited.mapInArrow(_turn_rows, from_arrow_schema(TURNS))


def chat_digests(rows: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per chat: what :func:`audit_chats` finds, and the SHA-256 of the mended ``role:text`` lines."""
    edited = _with_edits(rows, chat_col, turn_col, role_col, text_col)
    return edited.mapInArrow(_digest_rows, from_arrow_schema(DIGESTS))
