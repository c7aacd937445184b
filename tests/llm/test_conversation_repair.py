"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from reelrank.llm import conversation_repair as repair

REPAIRED = re.compile("(s?(ua)+)?")
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", ""]
TEXTS = ["a.", "b.", "c", "", " \n", "d!", "e", "f?"]


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = text.strip(repair.WHITE)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, letters and repaired turns of the best of all edits."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        own = [("D", 4, None)]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            own += [("K", extra, (role, text))] + [("R", 3 + extra, (new, text)) for new in ("user", "assistant")]
        options.append(own)
    added = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    best = None
    for edits in itertools.product(*options):
        for places in itertools.product(added, repeat=len(turns) + 1):
            kept, letters = [(role, "") for role in places[0]], "I" * len(places[0])
            for (letter, _, turn), more in zip(edits, places[1:]):
                letters += letter + "I" * len(more)
                kept += [turn] * (turn is not None) + [(role, "") for role in more]
            initials = [role[:1] for role, _ in kept]
            if all(initials) and REPAIRED.fullmatch("".join(initials)):
                found = sum(e[1] for e in edits) + 3 * sum(map(len, places)), letters, kept
                best = found if best is None or found[:2] < best[:2] else best
    return best


@pytest.mark.parametrize("settle_every", [1, 2, 512])
def test_cheapest_edits_match_a_full_search(monkeypatch, settle_every):
    monkeypatch.setattr(repair, "SETTLE_EVERY", settle_every)
    rng = random.Random(settle_every)
    for _ in range(120):
        turns = [(i, rng.choice(ROLES), rng.choice(TEXTS)) for i in range(rng.randint(0, 4))]
        edits = list(repair.repair(turns))
        kept = [(e.role, e.turn[2] if e.turn else "") for e in edits if e.letter != "D"]
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits), kept) == cheapest(turns), turns


def test_colliding_hashes_change_nothing(monkeypatch):
    rng = random.Random(4)
    talks = [[(i, rng.choice(ROLES), rng.choice(TEXTS) + str(rng.randint(0, 9))) for i in range(40)] for _ in range(30)]
    spelled = lambda: ["".join(e.letter for e in repair.repair(t)) for t in talks]
    want = spelled()
    monkeypatch.setattr(repair, "_PRIME", 3)
    assert spelled() == want


def test_settled_edits_free_their_turns():
    """A long conversation is handed on in parts and gives the same letters as in one piece."""
    rng = random.Random(5)
    turns = [(i, rng.choice(ROLES[:2]), f"{i}{rng.choice(['.', ''])}") for i in range(5000)]
    read = 0

    def counted():
        nonlocal read
        for read, turn in enumerate(turns, 1):
            yield turn

    edits = repair.repair(counted())
    first = next(edits)
    assert read <= 2 * repair.SETTLE_EVERY
    letters = first.letter + "".join(e.letter for e in edits)
    assert letters.count("I") == len(letters) - len(turns)


def test_reports_of_a_table(spark):
    rng = random.Random(6)
    turns = [(c, rng.choice([None, *range(6)]), rng.choice([None, *ROLES]), rng.choice([None, *TEXTS])) for c in range(60) for _ in range(rng.randint(1, 3))]
    turns += [(100, 0, "user", "Hello."), (100, 0, "user", "Hello."), (100, 4, "assistant", "Hi! " * 30_000), (None, 1, "user", "Alone.")]
    rows = [(*t, "x", 7) for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, cost int").repartition(5)
    got = {r.conv_id: r for r in repair.audit_conversations(table).collect()}
    assert set(got) == {t[0] for t in turns}
    order = lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])
    for conv_id, found in got.items():
        own = sorted(((n, " " if r is None else r, " " if x is None else x) for c, n, r, x in turns if c == conv_id), key=order)
        cost, audit, kept = cheapest(own)
        numbers = [n for n, *_ in own if n is not None]
        text = "\n".join(f"{r}:{x}" for r, x in kept)
        assert tuple(found) == (
            conv_id,
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults(own).count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:])),
            cost,
            audit,
            hashlib.sha256(text.encode()).hexdigest(),
        )
    edits = repair.repair_conversations(table).where("conv_id = 100").orderBy("step").collect()
    assert [(e.edit, e.fault, e.role) for e in edits] == [("K", None, "user"), ("D", "duplicate", None), ("K", None, "assistant")]
    assert not repair.audit_conversations(table.where("false")).count()
