"""Repair the structure of chat conversations with the fewest edits, found by branch and bound.

A sound conversation may open with the system and then alternates between user and assistant, who
has the last word. Turns are read in order, those without a number first; turns that share a number
by role, then by a hash of their text. Each turn can be at fault once, by the first that holds:

* blank: it has no visible character;
* duplicate: the conversation had the same role and text before;
* truncated: its last visible character is not a full stop, exclamation or question mark.

Edits are K (keep, free), R (give the turn the role that is due, 1), D (delete, 2) and I (insert an
empty turn, 5). Blank turns and duplicates must go; a truncated turn that stays costs 5 more. Of all
cheapest series of edits, the one that comes first in the alphabet is taken.

The search goes depth first over a stack of its own. The least cost of the turns still to come
bounds every branch, the best complete series so far is the incumbent, and a table for each place and
state drops every beginning that is no better than an earlier one. Long conversations are searched in
blocks of turns that may lie on several machines: each block is solved for every state it may begin
in, and a pass over the blocks' costs picks those that fit together best.

Rows without conv_id belong to no conversation and are left out. A null role or text counts as
empty. Repeated rows are duplicates. Other columns are not read. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from recurra.llm.tables import stored

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
RELABEL, DELETE, INSERT, CUT = 1, 2, 5, 5       # costs; CUT is that of a truncated turn that stays
BLOCK_TURNS = 500

# States: nothing yet, after the system, after a user, after an assistant.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)             # the state that the turn due in each state leads to
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {(OPEN, "s"): SYSTEM, (OPEN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
CLOSING = {OPEN: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


@lru_cache(None)
def _edits(state: int, initial: str, removed: bool, cut: bool) -> tuple[tuple[str, int, int], ...]:
    """The edits open to a turn: letter, cost and the state afterwards."""
    found = [("D", DELETE, state)]
    if not removed:
        if (state, initial) in FOLLOWS:
            found.append(("K", CUT * cut, FOLLOWS[state, initial]))
        found.append(("R", RELABEL + CUT * cut, DUE[state]))
    return tuple(found)


def _least_costs(turns: list[tuple[str, bool, bool]]) -> list[list[int]]:
    """For each place and state, a cost that the turns from there on cannot undercut: the cheapest
    edits if any state were a good end."""
    least = [[0] * 4]
    for turn in reversed(turns):
        costs = [min(cost + least[-1][to] for _, cost, to in _edits(state, *turn)) for state in range(4)]
        for _ in range(2):
            costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
        least.append(costs)
    return least[::-1]


def cheapest_edits(turns: list[tuple[str, bool, bool]], begin: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits of turns (first letter of the role, must go, is truncated) from a state on:
    their cost and letters, for each state that they can end in."""
    least = _least_costs(turns)
    ends = {USER, ASSISTANT, begin} | {SYSTEM for initial, removed, _ in turns if begin == OPEN and initial == "s" and not removed}
    best: dict[int, tuple[int, str]] = {}
    bars: dict[int, tuple[int, str]] = {}       # for each state, the worst incumbent that it could still replace
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, begin, 0, "")]
    while stack:
        at, state, cost, letters = stack.pop()
        if state in bars and (cost + least[at][state], letters) > bars[state]:
            continue
        if reached.get((at, state), (cost + 1, "")) <= (cost, letters):
            continue
        reached[at, state] = cost, letters
        if at == len(turns):
            best[state] = cost, letters
            for other in range(4):
                open_ends = {end for end in ends if end >= min(other, USER)}    # no edit leads back to an earlier state than USER
                if open_ends <= best.keys():
                    bars[other] = max(best[end] for end in open_ends)
            continue
        onward = [(at + 1, to, cost + more, letters + letter) for letter, more, to in _edits(state, *turns[at])]
        onward.append((at, DUE[state], cost + INSERT, letters + "I"))
        stack += sorted(onward, key=lambda x: (x[2] + least[x[0]][x[1]], x[3]), reverse=True)
    return best


def _turns(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and content, which stands for the text where rows should be small."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return rows.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"), F.unhex(F.md5(text)).alias("content"))


def _faults(turns: DataFrame) -> DataFrame:
    """Every turn without its text, with its fault. The first of equal turns is found by an
    aggregation and a join, which Spark can split, so one conversation may be of any length."""
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    same = ["conv_id", "role", "content"]
    place = F.struct(F.col("turn").isNotNull(), "turn")
    counted = turns.groupBy(*same, "turn", last.alias("last")).agg(F.count(F.lit(1)).alias("copies"))
    first = counted.groupBy(*same).agg(F.min(place).alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when((F.col("copy") > 1) | ~place.eqNullSafe(F.col("first")), "duplicate")
             .when(~F.col("last").isin(*ENDINGS), "truncated"))
    return (counted.join(first, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*same, "turn", "copy", fault.alias("fault")))


_TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("content", pa.binary()), ("fault", pa.string())])
_WAY = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())])
_BLOCK = "part int, block int, ways array<struct<begin: int, end: int, cost: long, letters: string>>, turns array<struct<turn: long, role: string, content: binary, fault: string>>"


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of sorted batches, conversation by conversation."""
    return groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row["conv_id"])


def _solved_blocks(kind: pa.DataType):
    schema = pa.schema([("conv_id", kind), ("part", pa.int32()), ("block", pa.int32()), ("ways", pa.list_(_WAY)), ("turns", pa.list_(_TURN))])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, out = TaskContext.get().partitionId(), True, []
        for conv_id, rows in _by_conversation(batches):
            for block, turns in enumerate(_cut(rows, BLOCK_TURNS)):
                brief = [(x["role"][:1], x["fault"] in ("blank", "duplicate"), x["fault"] == "truncated") for x in turns]
                # Only the first conversation of a task may have begun in another one.
                ways = [{"begin": begin, "end": end, "cost": cost, "letters": letters} for begin in (range(4) if first or block else (OPEN,))
                        for end, (cost, letters) in cheapest_edits(brief, begin).items()]
                out.append({"conv_id": conv_id, "part": part, "block": block, "ways": ways, "turns": turns})
                if len(out) == 200:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            first = False
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
    return solve


def _cut(rows: Iterator[dict], size: int) -> Iterator[list[dict]]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def fitting_ways(blocks: list[list[dict]]) -> list[tuple[int, str]]:
    """The state that each block of one conversation begins in and its letters, cheapest in all."""
    # Letters of one block that end in different states differ, and neither begins the other, as
    # both end with the edit of the same turn. So the first block that differs settles a tie.
    later = {state: INSERT * len(letters) for state, letters in CLOSING.items()}
    picks = []
    for ways in reversed(blocks):
        pick = {}
        for way in ways:
            rank = way["cost"] + later.get(way["end"], float("inf")), way["letters"], way["end"]
            pick[way["begin"]] = min(pick.get(way["begin"], rank), rank)
        picks.append(pick)
        later = {begin: cost for begin, (cost, _, _) in pick.items()}
    state, chosen = OPEN, []
    for pick in reversed(picks):
        _, letters, end = pick[state]
        chosen.append((state, letters))
        state = end
    chosen[-1] = chosen[-1][0], chosen[-1][1] + CLOSING[state]
    return chosen


def _chosen_ways(kind: pa.DataType):
    schema = pa.schema([("conv_id", kind), ("part", pa.int32()), ("block", pa.int32()), ("begin", pa.int32()), ("letters", pa.string())])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, rows in _by_conversation(batches):
            blocks = list(rows)
            out += [{"conv_id": conv_id, "part": x["part"], "block": x["block"], "begin": begin, "letters": letters}
                    for x, (begin, letters) in zip(blocks, fitting_ways([x["ways"] for x in blocks]))]
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
    return choose


_EDITED = "place array<int>, edit string, fault string, turn long, old_role string, role string, content binary"


def _edited_turns(kind: pa.DataType):
    schema = pa.schema([("conv_id", kind), ("place", pa.list_(pa.int32())), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64()),
                        ("old_role", pa.string()), ("role", pa.string()), ("content", pa.binary())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in batch.to_pylist():
                state, turns = block["begin"], iter(block["turns"])
                for at, letter in enumerate(block["letters"]):
                    turn = {} if letter == "I" else next(turns)
                    old = turn.get("role")
                    if letter == "K":
                        state = FOLLOWS[state, old[:1]]
                    elif letter != "D":
                        state = DUE[state]
                    out.append({"conv_id": block["conv_id"], "place": [block["part"], block["block"], at], "edit": letter, "fault": turn.get("fault"),
                                "turn": turn.get("turn"), "old_role": old, "role": {"K": old, "D": None}.get(letter, ROLES.get(state)), "content": turn.get("content")})
            yield pa.RecordBatch.from_pylist(out, schema)
    return edit


def repair_conversations(rows: DataFrame) -> DataFrame:
    """rows(conv_id, turn, role, text) to one row for each edit: conv_id, place (sorts the edits of a
    conversation), edit (K, R, D or I), fault (of the turn, else null), turn, old_role (both null for
    inserted turns), role and text (both null for deleted turns)."""
    turns = _turns(rows)
    id_type = turns.schema["conv_id"].dataType
    kind, id_column = to_arrow_type(id_type), f"conv_id {id_type.simpleString()}"
    order = ["conv_id", "turn", "role", "content", "copy"]
    ordered = _faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(ordered.mapInArrow(_solved_blocks(kind), f"{id_column}, {_BLOCK}"), "conversation_blocks")
    costs = blocks.select("conv_id", "part", "block", "ways").repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
    chosen = costs.mapInArrow(_chosen_ways(kind), f"{id_column}, part int, block int, begin int, letters string")
    edits = (blocks.drop("ways").join(chosen, ["conv_id", "part", "block"])
             .mapInArrow(_edited_turns(kind), f"{id_column}, {_EDITED}"))
    texts = turns.groupBy("conv_id", F.col("role").alias("old_role"), "content").agg(F.first("text").alias("text"))
    text = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text"))
    return (edits.join(texts, ["conv_id", "old_role", "content"], "left")
            .select("conv_id", "place", "edit", "fault", "turn", "old_role", "role", text.alias("text")))


_REPORT = pa.schema([(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _report(edits: Iterator[dict]) -> dict:
    """Faults, edits and hash of one conversation, from its edits in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    numbers, distinct, illegal, cost, audit, last, digest, joint = [], 0, 0, 0, [], None, hashlib.sha256(), b""
    for x in edits:
        audit.append(x["edit"])
        cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[x["edit"]] + CUT * (x["fault"] == "truncated" and x["edit"] != "D")
        if x["edit"] != "I":
            initial = x["old_role"][:1]
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            if x["fault"]:
                counts[x["fault"]] += 1
            if x["turn"] is not None and numbers[-1:] != [x["turn"]]:
                numbers, distinct = [*numbers[:1], x["turn"]], distinct + 1
        if x["edit"] != "D":
            digest.update(joint + f"{x['role']}:{x['text']}".encode())
            joint = b"\n"
    gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _reports(kind: pa.DataType):
    schema = pa.schema([("conv_id", kind), *_REPORT])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _cut(({"conv_id": conv_id, **_report(edits)} for conv_id, edits in _by_conversation(batches)), 1000):
            yield pa.RecordBatch.from_pylist(some, schema)
    return report


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of conversations: gaps in the numbering of its turns in rows,
    faults of each kind, neighbouring roles that may not follow each other, the cost and letters of its
    repair, and a hash of the repaired lines 'role:text'. Zeros and empty texts where rows has none.

    A hash has to read its conversation in order, so this last step streams each through one task."""
    edits = repair_conversations(rows)
    id_type = edits.schema["conv_id"].dataType
    reports = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _reports(to_arrow_type(id_type)), f"conv_id {id_type.simpleString()}, " + ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in _REPORT))
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    counts = [f.name for f in _REPORT if f.type == pa.int64()]
    return ids.join(reports, "conv_id", "left").fillna(0, counts).fillna({"audit": "", "repaired_sha256": EMPTY_SHA256})
