"""Repaired conversations, compared with a plain search over whole edit strings."""

import hashlib
import random

import pytest

from regiscope.llm import jobs, turn_repair

BLANKS = " \t\n\x0b\x0c\r"
KEEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    found, seen = [], set()
    for _, role, text in rows:
        if not text.strip(BLANKS):
            found.append("b")
        elif (role, text) in seen:
            found.append("d")
        else:
            found.append("-" if text.rstrip(BLANKS)[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def with_inserts(best):
    """Add up to three inserted turns before what ``best`` holds for each state."""
    for _ in range(3):
        options = {}
        for state in ("", "s", "u", "a"):
            role = "a" if state == "u" else "u"
            cost, audit, lines = best[role] if role in best else (10**9, "", ())
            options[state] = min(best.get(state, (10**9, "", ())), (cost + 3, "I" + audit, (NAMES[role] + ":", *lines)))
        best = options
    return best


def plain_repair(rows):
    """Cheapest edits and what they leave, from the last turn to the first."""
    best = with_inserts({"": (0, "", ()), "a": (0, "", ())})
    for (_, role, text), fault in reversed(list(zip(rows, faults_of(rows)))):
        now = {}
        for state, (cost, audit, lines) in best.items():
            options = [(cost + 4, "D" + audit, lines)]
            for new, letter, price in [(role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)]:
                if fault in "-t" and (after := KEEP.get((state, new[:1]))):
                    cost, audit, lines = best[after]
                    options.append((cost + price + 3 * (fault == "t"), letter + audit, (f"{new}:{text}", *lines)))
            now[state] = min(options)
        best = with_inserts(now)
    return best[""]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, lines = plain_repair(rows)
    faults = faults_of(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, "bdt"),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations():
    """Random turns, made up for the test; the last ones are far longer than a chunk."""
    draw = random.Random(5)
    texts = ["Yes.", "No", " ", "", "Why?", "Go on \n", "é!\t"]
    some = {k: [(draw.choice([None, 0, 1, 2, 3, 9]), draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)) for _ in range(draw.randrange(8))] for k in range(300)}
    some |= {
        300: [(i, "user", f"{i}.") for i in range(1201)] + [(1201, "assistant", "End.")],
        301: [(i, "user", "Again.") for i in range(900)],
        302: [(i, draw.choice(["user", "assistant", "system"]), f"{i}" + draw.choice([".", "", "?"])) for i in range(1500)],
        303: [(0, "system", "Be kind.")] + [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(700)],
        None: [(0, "assistant", "Without an id.")],
    }
    return some


def test_repairs_equal_a_plain_search(table):
    made = made_up_conversations()
    rows = [(key, *turn, 1, "x") for key, turns in made.items() for turn in turns]
    turns = table(rows, "conv_id long, turn long, role string, text string, place int, conversation string")
    known = table([(key,) for key in made], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in jobs.repaired_conversations(turns, known).collect()}
    assert found.keys() == made.keys()
    for key, turns in made.items():
        assert found[key] == expected(turns), key


def test_missing_values_and_empty_tables(table):
    schema = "conv_id long, turn long, role string, text string"
    odd = table([(1, None, None, None), (1, 5, None, "Hello."), (1, 5, "assistant", None)], schema)
    (row,) = turn_repair.repair_summary(turn_repair.repair_turns(odd)).collect()
    assert (row.gaps, row.blank, row.illegal, row.audit) == (0, 2, 2, "DDD")
    assert turn_repair.repair_turns(odd.filter("false")).count() == 0
    (row,) = jobs.repaired_conversations(odd.filter("false"), odd).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


@pytest.mark.parametrize("turns, left", [
    ([(0, "user", "Hi."), (1, "user", "Hello?")], [("user", "Hi."), ("assistant", "Hello?")]),
    ([(0, "system", "Be kind.")], []),
    ([(0, "assistant", "Welcome."), (1, "user", "Hi."), (2, "assistant", "So?")], [("user", ""), ("assistant", "Welcome."), ("user", "Hi."), ("assistant", "So?")]),
])
def test_what_is_left(table, turns, left):
    repaired = turn_repair.repair_turns(table([(1, *turn) for turn in turns], "conv_id long, turn long, role string, text string"))
    kept = repaired.filter("edit != 'D'").orderBy("place", "step").collect()
    assert [(r.repaired_role, r.text) for r in kept] == left
