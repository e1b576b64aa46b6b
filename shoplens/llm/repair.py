"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or turns of user and assistant in alternation that end with
the assistant, after at most one system turn.  Edits that lead there have a cost, and the
cheapest are wanted.

What an edit does depends on a turn's role and fault only, so a conversation is a string over
a small alphabet, and many conversations share much of theirs.  Frequent pairs of symbols,
counted over the whole corpus, become rules of a grammar (Re-Pair).  Every symbol has a
matrix: for each state before and after, the least cost and the edits that reach it.  A
rule's matrix is the min-plus product of the two that it stands for, worked out once and
shared; its edits are a rope that points into theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn adds that breaks off and is not deleted.
BROKEN_OFF = 3
#: Most rules of the grammar.  It bounds what is sent to tasks, not what is repaired:
#: symbols without a common rule are multiplied for each conversation.
MOST_RULES = 4_096

#: What :func:`structured` counts in each conversation.
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

_SPACE = " \t\n\v\f\r"
_ENDS = ".!?"

# States: nothing yet, after the system's turn, after the user's, after the assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND = (_START, _ASSISTANT)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEPT = {(_START, "s"): _SYSTEM} | {(before, _ROLE[after][0]): after for before, after in _NEXT.items()}

# A turn that must go, and any other by its role's initial, in capitals if it breaks off.
_GONE, _ROLES = "x", "sua-"
_TURNS = _GONE + _ROLES + "SUA+"

#: Edits as nested pairs of strings.  Not joined before a conversation is done.
Rope = str | tuple
#: By states before and after: cost, order among all edits from the same state, and edits.
Matrix = list[list[tuple[int, int, Rope] | None]]


def faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn (role and text): ``blank``, ``duplicate`` of an earlier
    one, ``truncated`` before its sentence ends, or None."""
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(_SPACE)
        found.append(
            "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in _ENDS else None
        )
        seen.add((role, text))
    return found


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return _GONE
    initial = role[:1] if role[:1] in tuple("sua") else "-"
    return _TURNS[1 + len(_ROLES) + _ROLES.index(initial)] if fault else initial


def _ranked(cells: list[list[tuple]]) -> Matrix:
    """Edits from one state to several never begin with one another, as each ends with the
    edit of the last turn.  So their order holds whatever follows, and a number can stand
    for it."""
    ranked = []
    for row in cells:
        order = {key: n for n, key in enumerate(sorted(cell[1] for cell in row if cell))}
        ranked.append([cell and (cell[0], order[cell[1]], cell[2]) for cell in row])
    return ranked


def _turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, with turns inserted before it where that helps."""
    broken = BROKEN_OFF * (symbol in _TURNS[1 + len(_ROLES):])
    initial = _TURNS[1 + _TURNS[1:].index(symbol) % len(_ROLES)] if symbol != _GONE else None
    cells: list[list[tuple | None]] = [[None] * 4 for _ in range(4)]
    for before, inserted in product(range(4), range(3)):
        at = before
        for _ in range(inserted):
            at = _NEXT[at]
        edits = [(DELETE, at, COST[DELETE])]
        if initial:
            edits.append((REROLE, _NEXT[at], COST[REROLE] + broken))
            if (at, initial) in _KEPT:
                edits.append((KEEP, _KEPT[at, initial], COST[KEEP] + broken))
        for edit, after, cost in edits:
            text = INSERT * inserted + edit
            cell = (inserted * COST[INSERT] + cost, text, text)
            if cells[before][after] is None or cell[:2] < cells[before][after][:2]:
                cells[before][after] = cell
    return _ranked(cells)


def _joined(left: Matrix, right: Matrix) -> Matrix:
    """The min-plus product: the cheapest way over any state between, ties to the first in order."""
    cells: list[list[tuple | None]] = [[None] * 4 for _ in left]
    for before, after in product(range(len(left)), range(4)):
        ways = [
            (a[0] + b[0], (a[1], b[1]), (a[2], b[2]))
            for between in range(4) if (a := left[before][between]) and (b := right[between][after])
        ]
        cells[before][after] = min(ways, key=lambda way: way[:2], default=None)
    return _ranked(cells)


def _edits(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            waiting.extend(reversed(top))
    return "".join(parts)


class Grammar:
    """Rules in steps: all pairs of one step are replaced together, before the next step."""

    def __init__(self) -> None:
        self.steps: list[dict[str, str]] = []
        self.matrices = {symbol: _turn_matrix(symbol) for symbol in _TURNS}
        self.known: dict[str, tuple[int, str]] = {}

    def add(self, pairs: Sequence[str]) -> bool:
        """One more step with those of ``pairs``, the most frequent first, that cannot overlap."""
        firsts, seconds, step = set(), set(), {}
        for pair in pairs:
            a, b = pair
            if len(self.matrices) - len(_TURNS) == MOST_RULES:
                break
            if a in seconds or b in firsts or (a == b and a in firsts | seconds):
                continue
            if a == b:
                # A symbol that pairs with itself is in no other pair.
                firsts, seconds = firsts | {a}, seconds | {a}
            else:
                firsts.add(a)
                seconds.add(b)
            step[pair] = chr(0x10000 + len(self.matrices))
            self.matrices[step[pair]] = _joined(self.matrices[a], self.matrices[b])
        if step:
            self.steps.append(step)
        return bool(step)

    def shortened(self, symbols: str) -> str:
        for step in self.steps:
            symbols = re.sub("|".join(map(re.escape, step)), lambda pair: step[pair[0]], symbols)
        return symbols

    def cheapest(self, symbols: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of several, the first in ASCII order."""
        if (known := self.known.get(symbols)) is None:
            reached: Matrix = [[(0, 0, "")] + [None] * 3]
            for symbol in self.shortened(symbols):
                reached = _joined(reached, self.matrices[symbol])
            ways = []
            for at, way in enumerate(reached[0]):
                if way:
                    missing = 0
                    while at not in _SOUND:
                        at, missing = _NEXT[at], missing + 1
                    ways.append((way[0] + missing * COST[INSERT], way[1], (way[2], INSERT * missing)))
            cost, _, rope = min(ways, key=lambda way: way[:2])
            known = cost, _edits(rope)
            if len(symbols) <= 64 and len(self.known) < 100_000:
                self.known[symbols] = known
        return known


def edited(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """``turns`` after ``edits``."""
    state, out, rest = _START, [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        state = _KEPT[state, role[0]] if edit == KEEP else _NEXT[state]
        out.append((role if edit == KEEP else _ROLE[state], text))
    return out


def _learned(symbols: DataFrame) -> Grammar:
    """Rules for pairs that occur more than once in the corpus.

    ``symbols``: distinct strings and their ``count``.  Each step counts the pairs left over
    and takes at most as many of them as there may be rules.
    """
    grammar, growing = Grammar(), True
    while growing:

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found, counts = [], []
                for text, count in zip(b.column("symbols").to_pylist(), b.column("count").to_pylist()):
                    short = grammar.shortened(text)
                    found.extend(short[i : i + 2] for i in range(len(short) - 1))
                    counts.extend([count] * (len(short) - 1))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(counts, pa.int64())], ["pair", "count"])

        frequent = (
            symbols.mapInArrow(pairs, "pair string, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
            .where("count > 1").orderBy(F.desc("count"), "pair").limit(MOST_RULES)
        )
        growing = grammar.add([r["pair"] for r in frequent.collect()])
    return grammar


def structured(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``turns`` in order, their ``symbols``, and the counts
    ``gaps``, ``blank``, ``duplicate``, ``truncated`` and ``illegal``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by ``turn``, null first; those
    with the same number by role and text.  A null role or text is one space.  ``gaps``
    are numbers missing between the first and the last turn, ``illegal`` neighbours whose
    roles do not follow one another.  A conversation is one training example and is looked
    at whole.
    """
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            symbols, found = [], []
            for row in b.column("turns"):
                row = row.as_py()
                said = [(t["role"], t["text"]) for t in row]
                wrong = faults(said)
                symbols.append("".join(_symbol(role, fault) for (role, _), fault in zip(said, wrong)))
                numbers = {t["turn"] for t in row} - {None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                follow = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(said, said[1:]))
                found.append([gaps, *(wrong.count(kind) for kind in ("blank", "duplicate", "truncated")), follow])
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(symbols, pa.string()), *(pa.array([f[i] for f in found], pa.int64()) for i in range(len(COUNTS)))],
                [*b.schema.names, "symbols", *COUNTS],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    said = "array<struct<turn: bigint, role: string, text: string>>"
    return grouped.mapInArrow(
        of_batches, f"conv_id {kind}, turns {said}, symbols string, {', '.join(f'{c} bigint' for c in COUNTS)}"
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conversations`` as :func:`structured` gives them, with the ``cost`` of the cheapest
    repair, its edits' initials as ``audit``, and the ``repaired`` turns, in place of
    ``turns`` and ``symbols``.  They are read more than once, so they should be stored."""
    grammar = _learned(stored(conversations.groupBy("symbols").count(), "conversation_symbols"))
    rest = [c for c in conversations.columns if c not in ("turns", "symbols")]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for b in batches:
            costs, audits, repaired = [], [], []
            for symbols, row in zip(b.column("symbols").to_pylist(), b.column("turns")):
                cost, edits = grammar.cheapest(symbols)
                costs.append(cost)
                audits.append(edits)
                said = [(t["role"], t["text"]) for t in row.as_py()]
                repaired.append([{"role": role, "text": text} for role, text in edited(said, edits)])
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in rest), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(repaired, kind)],
                [*rest, "cost", "audit", "repaired"],
            )

    columns = ", ".join(f"{c} {conversations.schema[c].dataType.simpleString()}" for c in rest)
    return conversations.mapInArrow(
        of_batches, f"{columns}, cost bigint, audit string, repaired array<struct<role: string, text: string>>"
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` (``conv_id``), what its repair did, and
    a digest of the repaired turns.  Those without any of ``turns`` count as sound."""
    repaired = repair_conversations(stored(structured(turns), "conversation_structure"))
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = [*COUNTS, "cost"]
    found = repaired.select(F.col("conv_id").alias("__id"), *counts, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    return conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("__id")), "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
