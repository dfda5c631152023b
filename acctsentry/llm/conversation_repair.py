"""Repairs the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or
inserted; each edit has a cost.  The repairs of a conversation form a weighted
hypergraph: an item says that the turns up to some place can be edited so that
the roles so far end in some state, and a deduction joins such an item with a
repair of what follows.  Both cost and the string of edits only grow with every
deduction, so an agenda ordered by them settles each item the first time that
it is popped (Knuth's generalisation of Dijkstra's algorithm).

Conversations of any length are cut into pieces of bounded size.  A piece is
repaired for every state in which it may begin, and its repairs are in turn
what the deductions over the whole conversation join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctsentry.llm.tables import stored

# States of the roles so far: none yet, or the role that came last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SPOKEN = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND = (NONE, ASSISTANT)

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
# Distinct turns of a piece, and pieces joined at once.
PIECE_TURNS = 256
JOINED_PIECES = 32
HASHED_ROWS = 1000

# Ways through a part of a conversation: from a state, to (state, cost, edits).
Moves = dict[int, list[tuple[int, int, str]]]


@lru_cache(maxsize=10_000)
def turn_moves(initial: str, must_go: bool, truncated: bool, copies: int) -> Moves:
    """The edits of one turn and of its exact copies, which must be deleted."""
    copy_cost, copy_edits = DELETE_COST * (copies - 1), "D" * (copies - 1)
    moves: Moves = {state: [(state, copy_cost + DELETE_COST, "D" + copy_edits)] for state in SPOKEN}
    if must_go:
        return moves
    kept = copy_cost + TRUNCATED_COST * truncated
    for state, ways in moves.items():
        if (state, initial) in AFTER:
            ways.append((AFTER[state, initial], kept, "K" + copy_edits))
        ways.append((SPOKEN[state], kept + REROLE_COST, "R" + copy_edits))
    return moves


def lightest(parts: list[Moves], start: int, goals: Iterable[int] = ()) -> dict[int, tuple[int, str]]:
    """The cheapest edits, and of these the first in ASCII order, that lead
    from ``start`` through all ``parts`` to each state; with ``goals``, only to
    the goal that is settled first."""
    agenda: list[tuple[int, str, int, int]] = [(0, "", 0, start)]
    settled: set[tuple[int, int]] = set()
    found: dict[int, tuple[int, str]] = {}
    while agenda:
        cost, edits, at, state = heappop(agenda)
        if (at, state) in settled:
            continue
        settled.add((at, state))
        if at == len(parts):
            found[state] = cost, edits
            if state in goals:
                return {state: (cost, edits)}
        elif state in parts[at]:
            for after, extra, letters in parts[at][state]:
                if (at + 1, after) not in settled:
                    heappush(agenda, (cost + extra, edits + letters, at + 1, after))
        if (at, SPOKEN[state]) not in settled:
            heappush(agenda, (cost + INSERT_COST, edits + "I", at, SPOKEN[state]))
    return found


def through(parts: list[Moves], starts: Iterable[int]) -> Moves:
    """Many parts as one."""
    return {start: [(end, *way) for end, way in lightest(parts, start).items()] for start in starts}


def repair(parts: list[Moves]) -> tuple[int, str]:
    """Cost and edits of the lightest repair of a whole conversation."""
    while len(parts) > JOINED_PIECES:
        parts = [through(parts[i : i + JOINED_PIECES], SPOKEN) for i in range(0, len(parts), JOINED_PIECES)]
    (best,) = lightest(parts, NONE, SOUND).values()
    return best


def _marked_turns(turns: DataFrame) -> DataFrame:
    """Every distinct turn with its number of copies and its faults, without
    its text."""
    end = F.substr(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(-1), F.lit(1))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    marked = turns.select("conv_id", "turn", "role", F.md5("text").alias("text_id"), (end == "").alias("blank"), (~end.isin(*SENTENCE_ENDS)).alias("truncated"))
    distinct = marked.groupBy(*marked.columns).agg(F.count("*").alias("copies")).withColumn("place", place)
    said = ["conv_id", "role", "text_id"]
    first = distinct.groupBy(*said).agg(F.min("place").alias("first"))
    return distinct.join(first, said).withColumn("repeated", F.col("place") > F.col("first")).drop("first")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts a partition's turns, in order, into pieces and repairs each."""
    number = TaskContext.get().partitionId() << 33
    held: list[dict] = []
    begins = False
    for batch in batches:
        made = []
        for row in batch.to_pylist():
            other = bool(held) and row["conv_id"] != held[0]["conv_id"]
            if other or len(held) == PIECE_TURNS:
                made.append(_piece(number, held, begins and other))
                number, held, begins = number + 1, [], other
            held.append(row)
        if made:
            yield pa.RecordBatch.from_pylist(made, _piece_schema(batch.schema))
        schema = batch.schema
    if held:
        yield pa.RecordBatch.from_pylist([_piece(number, held, False)], _piece_schema(schema))


def _piece_schema(turns: pa.Schema) -> pa.Schema:
    strings, longs = pa.list_(pa.string()), pa.list_(pa.int64())
    counts = [(name, pa.int64()) for name in ("numbers", "first_turn", "last_turn", "blank", "duplicate", "truncated", "illegal")]
    return pa.schema([
        ("conv_id", turns.field("conv_id").type), ("piece", pa.int64()), ("roles", strings), ("text_ids", strings), ("copies", longs),
        ("starts", longs), ("ends", longs), ("costs", longs), ("edits", strings), ("first_role", pa.string()), ("last_role", pa.string()), *counts,
    ])


PIECE_COLUMNS = (
    "piece long, roles array<string>, text_ids array<string>, copies array<long>, starts array<long>, ends array<long>, costs array<long>, "
    "edits array<string>, first_role string, last_role string, numbers long, first_turn long, last_turn long, blank long, duplicate long, truncated long, illegal long"
)


def _illegal(before: str, after: str) -> bool:
    return before[:1] + after[:1] not in ("su", "ua", "au")


def _piece(number: int, rows: list[dict], whole: bool) -> dict:
    """One piece: its turns, its faults, and its ways.  A piece that is a whole
    conversation needs only the way that repairs it."""
    parts = [turn_moves(r["role"][:1], r["blank"] or r["repeated"], r["truncated"], r["copies"]) for r in rows]
    if whole:
        ways = [(NONE, end, *way) for end, way in lightest(parts, NONE, SOUND).items()]
    else:
        ways = [(start, *way) for start, found in through(parts, SPOKEN).items() for way in found]
    starts, ends, costs, edits = map(list, zip(*ways))
    roles = [r["role"] for r in rows]
    numbers = sorted({r["turn"] for r in rows if r["turn"] is not None})
    return {
        "conv_id": rows[0]["conv_id"], "piece": number, "roles": roles, "text_ids": [r["text_id"] for r in rows], "copies": [r["copies"] for r in rows],
        "starts": starts, "ends": ends, "costs": costs, "edits": edits, "first_role": roles[0], "last_role": roles[-1],
        "numbers": len(numbers), "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
        "blank": sum(r["copies"] for r in rows if r["blank"]),
        "duplicate": sum(r["copies"] - (not r["repeated"]) for r in rows if not r["blank"]),
        "truncated": sum(r["truncated"] and not r["blank"] and not r["repeated"] for r in rows),
        "illegal": sum(r["copies"] - 1 for r in rows) + sum(map(_illegal, roles, roles[1:])),
    }


REPORT_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the pieces of each conversation.  Every piece gets its share of
    the edits; the conversation's report stands at its first piece."""
    schema: list[pa.Schema] = []

    def rows() -> Iterator[dict]:
        for batch in batches:
            schema[:] = [pa.schema([
                batch.schema.field("conv_id"), ("piece", pa.int64()), ("letters", pa.string()), ("place", pa.int64()), ("opened", pa.bool_()),
                *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
            ])]
            yield from batch.to_pylist()

    out: list[dict] = []
    for _, group in groupby(rows(), lambda row: row["conv_id"]):
        out.extend(_joined(list(group)))
        if len(out) >= HASHED_ROWS:
            yield pa.RecordBatch.from_pylist(out, schema[0])
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema[0])


def _joined(pieces: list[dict]) -> list[dict]:
    parts: list[Moves] = []
    for piece in pieces:
        moves: Moves = {}
        for start, end, cost, edits in zip(piece["starts"], piece["ends"], piece["costs"], piece["edits"]):
            moves.setdefault(start, []).append((end, cost, edits))
        parts.append(moves)
    cost, audit = repair(parts)
    opened = (len(audit) - audit.count("D")) % 2 == 1
    numbered = [p for p in pieces if p["numbers"]]
    shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    report = {name: sum(p[name] for p in pieces) for name in ("blank", "duplicate", "truncated", "illegal")}
    report["illegal"] += sum(_illegal(a["last_role"], b["first_role"]) for a, b in zip(pieces, pieces[1:]))
    report["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(p["numbers"] for p in numbered) + shared if numbered else 0
    out, at, place = [], 0, 0
    for piece in pieces:
        turns, end = piece["n_turns"], at
        while turns:
            turns -= audit[end] != "I"
            end += 1
        if piece is pieces[-1]:
            end = len(audit)
        letters = audit[at:end]
        out.append({"conv_id": piece["conv_id"], "piece": piece["piece"], "letters": letters, "place": place, "opened": opened})
        at, place = end, place + len(letters) - letters.count("D")
    out[0] |= report | {"cost": cost, "audit": audit}
    return out


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a repaired conversation holds, in order, without texts."""
    for batch in batches:
        out = []
        for piece in batch.to_pylist():
            turns = ((role, text, i == 0) for role, text, n in zip(piece["roles"], piece["text_ids"], piece["copies"]) for i in range(n))
            place = piece["place"]
            for letter in piece["letters"]:
                role, text, _ = next(turns) if letter != "I" else (None, None, False)
                if letter == "D":
                    continue
                if letter != "K":
                    role = "assistant" if (place - piece["opened"]) % 2 else "user"
                out.append({"conv_id": piece["conv_id"], "place": place, "edit": letter, "role": role, "text_id": text})
                place += 1
        yield pa.RecordBatch.from_pylist(out, pa.schema([batch.schema.field("conv_id"), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text_id", pa.string())]))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns`` (``conv_id, turn, role, text``; other columns are
    ignored) and returns the repaired turns and a report.

    Turns stand in the order of ``turn``, those without a number first, and
    with equal numbers in a fixed order by role and text.  A null role or text
    counts as one space; rows without a ``conv_id`` belong to no conversation
    and are left out.  A turn is blank (only white space), else a duplicate
    (its role and text stood earlier in the conversation), else truncated (it
    doesn't end a sentence), or sound.

    Repaired turns: ``conv_id, place`` (from 0), ``edit`` (``K`` kept, ``R``
    given another role, ``I`` inserted), ``role, text``.  A conversation of
    which nothing can be kept has none.

    Report, one row for each ``conv_id``: ``gaps`` in the numbering, the
    ``blank``, ``duplicate`` and ``truncated`` turns, the ``illegal`` pairs of
    neighbouring roles, the ``cost`` of the repair and its edits as ``audit``.
    """
    space = F.lit(" ")
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    conv_id = f"conv_id {dict(turns.dtypes)['conv_id']}"
    order = ["conv_id", "place", "role", "text_id"]
    marked = _marked_turns(turns).repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    pieces = stored(marked.mapInArrow(_pieces, f"{conv_id}, {PIECE_COLUMNS}"), "conversation-pieces")
    n_turns = F.aggregate("copies", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_turns")
    narrow = pieces.select(*[c for c in pieces.columns if c not in ("roles", "text_ids", "copies")], n_turns)
    joined = stored(
        narrow.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
        .mapInArrow(_conversations, f"{conv_id}, piece long, letters string, place long, opened boolean, {REPORT_COLUMNS}"),
        "conversation-edits",
    )
    edited = (
        pieces.select("conv_id", "piece", "roles", "text_ids", "copies").join(joined.select("piece", "letters", "place", "opened"), "piece")
        .mapInArrow(_edited, f"{conv_id}, place long, edit string, role string, text_id string")
    )
    texts = turns.select("conv_id", F.md5("text").alias("text_id"), "text").dropDuplicates(["conv_id", "text_id"])
    repaired = edited.join(texts, ["conv_id", "text_id"], "left").select("conv_id", "place", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    return repaired, joined.where("audit is not null").drop("piece", "letters", "place", "opened")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come in order; no
    conversation is held in memory."""
    current, digest, ids, found, kind = None, None, [], [], None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest is not None:
                    ids.append(current)
                    found.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if len(ids) >= HASHED_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])
            ids, found = [], []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([*ids, current], kind), pa.array([*found, digest.hexdigest()], pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` for every ``conv_id`` of
    ``ids``, with the SHA-256 of the repaired ``role:text`` lines.  An id
    without turns has zeros, no edits and the digest of an empty text."""
    repaired, report = repair_conversations(turns)
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    digests = lines.mapInArrow(_digests, f"conv_id {dict(lines.dtypes)['conv_id']}, repaired_sha256 string")
    whole = ids.where("conv_id is not null").select("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return whole.fillna(0).fillna(empty)
