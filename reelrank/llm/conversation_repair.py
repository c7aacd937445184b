"""Conversation structure repair: the cheapest edits that make turns alternate, as an audit of letters.

Repaired roles are nothing, or an optional system turn and pairs of user and assistant turns. A dynamic program
walks a conversation once and keeps, for each role that can stand last, the cheapest edits so far.
Edits are nodes linked to the one before, so all these paths share what they have in common. Each
node knows the hash of its letters up to there and its ancestors 1, 2, 4, ... steps back: when two paths cost the
same, jumps over unequal hashes lead to the first letter in which they differ. Equal beginnings are always the same
nodes, which shows whether a hash collision misled the search; the letters are then compared one by one.

What all paths have in common is settled and is handed on at once. A task therefore holds a stretch of a long
conversation, with a digest of each earlier turn for finding repeats, and not its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_package_on_workers

WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"  # the last role of a repaired beginning
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SETTLE_EVERY = 512  # turns
_BASE, _PRIME = 911_382_323, (1 << 61) - 1

EDITS = "conv_id bigint, step bigint, edit string, cost int, fault string, illegal boolean, turn bigint, role string, text string"
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class Edit:
    """The last edit of a path. ``turn`` is the edited turn: number, role, text, fault, illegal; none for an insertion."""

    __slots__ = ("letter", "cost", "role", "turn", "depth", "hash", "up")

    def __init__(self, before: Edit | None, letter: str = "", cost: int = 0, role: str | None = None, turn: tuple | None = None):
        self.letter, self.cost, self.role, self.turn = letter, cost, role, turn
        self.depth, self.hash = 0, 0
        if before:
            self.depth = before.depth + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        self.link(before)

    def link(self, before: Edit | None) -> None:
        """Set the ancestors 1, 2, 4, ... steps back."""
        self.up = [before] if before else []
        while before and len(before.up) >= len(self.up):
            before = before.up[len(self.up) - 1]
            self.up.append(before)

    def ancestor(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[min(len(node.up), (node.depth - depth).bit_length()) - 1]
        return node

    def path(self) -> list[Edit]:
        """The edits up to this one; the path's root is not among them."""
        found, node = [], self
        while node.up:
            found.append(node)
            node = node.up[0]
        return found[::-1]


def _parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which two paths differ by hash, or the ends of their common length."""
    depth = min(a.depth, b.depth)
    a, b = a.ancestor(depth), b.ancestor(depth)
    for k in range(len(a.up) - 1, -1, -1):
        if k < len(a.up) and a.up[k].hash != b.up[k].hash:
            a, b = a.up[k], b.up[k]
    return a, b


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of path ``a`` precede those of ``b`` in ASCII order."""
    x, y = _parting(a, b)
    if x is y:
        return a.depth < b.depth
    if x.up[0] is y.up[0]:
        return x.letter < y.letter
    return [e.letter for e in a.path()] < [e.letter for e in b.path()]  # a collision


def _better(new: tuple[int, Edit], old: tuple[int, Edit] | None) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and comes_first(new[1], old[1]))


def _offer(paths: dict, last: str, total: int, before: Edit, letter: str, role: str | None, turn: tuple | None, extra: int = 0) -> None:
    """Extend ``before``, which costs ``total``, by an edit, if that is the best path to ``last``."""
    cost = COST[letter] + extra
    if last not in paths or total + cost <= paths[last][0]:
        new = total + cost, Edit(before, letter, cost, role, turn)
        if _better(new, paths.get(last)):
            paths[last] = new


def _insert(paths: dict) -> dict:
    """Let turns be inserted: at most two in one place, as more would only add a pair."""
    for last in (NOTHING, SYSTEM, ASSISTANT, USER):
        if last in paths:
            total, before = paths[last]
            _offer(paths, FOLLOWS[last], total, before, INSERT, ROLES[FOLLOWS[last]], None)
    # Whatever can follow nothing or a system turn can follow an answer, but for one system turn to delete.
    answer = paths[ASSISTANT][0]
    for last, spare in ((NOTHING, COST[DELETE]), (SYSTEM, 0)):
        if last in paths and paths[last][0] > answer + spare:
            del paths[last]
    return paths


def _advance(paths: dict, turn: tuple) -> dict:
    """All paths after one more turn."""
    _, role, _, fault, _ = turn
    after: dict = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for last, (total, before) in paths.items():
        _offer(after, last, total, before, DELETE, None, turn)
        if fault in ("blank", "duplicate"):
            continue
        due = FOLLOWS[last]
        if role[:1] == due or (role[:1] == SYSTEM and last == NOTHING):
            _offer(after, role[:1], total, before, KEEP, role, turn, extra)
        _offer(after, due, total, before, REROLE, ROLES[due], turn, extra)
    return _insert(after)


def _settled(paths: dict) -> list[Edit]:
    """Cut off and return the edits that all paths share."""
    ends = [node for _, node in paths.values()]
    shared = ends[0]
    for end in ends[1:]:
        x, y = _parting(shared, end)
        if x is not y and x.up[0] is not y.up[0]:
            return []  # a collision: settle later
        shared = x if x is y else x.up[0]
    done = shared.path() if shared.up else []
    if done:
        rest = {id(node): node for end in ends for node in end.path() if node.depth > shared.depth}
        shared.up = []
        for node in sorted(rest.values(), key=lambda node: node.depth):
            node.link(node.up[0])
    return done


def repair(turns: Iterable[tuple]) -> Iterator[Edit]:
    """The edits of one conversation, given as (number, role, text) in order."""
    paths, seen, before = _insert({NOTHING: (0, Edit(None))}), set(), None
    for count, (number, role, text) in enumerate(turns, 1):
        said = text.strip(WHITE)
        digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if digest in seen else None if said[-1] in ".!?" else "truncated"
        seen.add(digest)
        illegal = before is not None and before[:1] + role[:1] not in ("su", "ua", "au")
        paths, before = _advance(paths, (number, role, text, fault, illegal)), role
        if count % SETTLE_EVERY == 0:
            yield from _settled(paths)
    ends = [paths[last] for last in (NOTHING, ASSISTANT) if last in paths]
    yield from (ends[1] if len(ends) > 1 and _better(ends[1], ends[0]) else ends[0])[1].path()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation's id and its turns, read as they are needed."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    ahead = next(rows, None)

    def own(conv_id: int | None) -> Iterator[tuple]:
        nonlocal ahead
        while ahead and ahead[0] == conv_id:
            yield ahead[1:]
            ahead = next(rows, None)

    while ahead:
        conv_id = ahead[0]
        yield conv_id, own(conv_id)


def _edit_rows(conv_id: int | None, edits: Iterable[Edit]) -> Iterator[tuple]:
    for step, e in enumerate(edits):
        number, _, text, fault, illegal = e.turn or (None, None, "", None, False)
        yield conv_id, step, e.letter, e.cost, fault, illegal, number, e.role, None if e.letter == DELETE else text


def _report_row(conv_id: int | None, edits: Iterable[Edit]) -> Iterator[tuple]:
    """The conversation's faults, costs and repaired text in one row."""
    faults, illegal, cost, audit, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, [], sha256()
    least, latest, distinct, kept = None, None, 0, 0
    for e in edits:
        audit.append(e.letter)
        cost += e.cost
        if e.turn:
            number, _, _, fault, out_of_order = e.turn
            illegal += out_of_order
            if fault:
                faults[fault] += 1
            if number is not None and number != latest:  # turns come in order
                least, latest, distinct = number if least is None else least, number, distinct + 1
        if e.letter != DELETE:
            text = e.turn[2] if e.turn else ""
            digest.update(("\n" * (kept > 0) + f"{e.role}:{text}").encode())
            kept += 1
    gaps = 0 if least is None else latest - least + 1 - distinct
    yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _each_conversation(turns: DataFrame, rows_of: Callable, schema: str) -> DataFrame:
    ensure_package_on_workers(turns.sparkSession)
    read = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    arrow = pa.schema([(name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}[kind])
                       for name, kind in (column.split() for column in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, own in _conversations(batches):
            for row in rows_of(conv_id, repair(own)):
                rows.append(row)
                size += 100 + len(row[-1] or "")
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, in the order of ``step``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by ``turn``, nulls first, then by role
    and text. ``edit`` is K (keep), R (new role), D (delete) or I (insert an empty turn); ``role`` and ``text`` are those of
    the repaired turn, null where it is deleted. ``fault`` is the turn's first of ``blank``, ``duplicate`` (said before in
    this role) and ``truncated`` (no closing sign); blank and duplicate turns are always deleted. ``illegal`` marks
    turns whose role cannot follow the one before. Null roles and texts are read as one space. Of equally cheap repairs
    the first by its letters is taken. Conversations without turns have no rows; a null ``conv_id`` is one of its own.
    """
    return _each_conversation(turns, _edit_rows, EDITS)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation that has turns: its faults, the repair's letters and cost, and the repaired text's SHA-256.

    ``gaps`` counts the numbers missing between the first and the last ``turn``. Repaired turns are hashed as
    ``role:text`` lines. Otherwise as :func:`repair_conversations`.
    """
    return _each_conversation(turns, _report_row, REPORT)
