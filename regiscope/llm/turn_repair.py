"""Repair the order of turns in conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user
turn and an assistant turn. Each turn is kept, given the role that fits there, or
deleted; turns without text can be inserted anywhere. Blank and repeated turns must go,
and a turn whose text is cut off costs more if it stays.

The cheapest edits come from a Viterbi search that runs in parallel: conversations are
cut into chunks, and each chunk is worked backwards from speculative costs behind it.
Chunks are then run again from all costs that were found at the start of a chunk,
until these differ from known ones by constants only. At most 30 such cost vectors
exist, so the number of passes doesn't grow with the length of a conversation. A walk
over the chunks stitches the costs together, and a trace from front to back takes, among
the cheapest edits, those whose initials come first in ASCII.

Defined results: a null role or text counts as one blank, so such a turn is blank or
needs a role. Turns with one number follow their role, then the beginning of their text. Rows without
a conversation id form a conversation. Exact repeats are found within a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.session import work_dir
from regiscope.sources.sinks import materialise

#: Turns in a row that one search covers: 2**8.
CHUNK_BITS = 8
#: What edits cost, and what it costs to leave a truncated turn in.
DELETE, INSERT, CHANGE_ROLE, TRUNCATED = 4, 3, 3, 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_KEEP = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: The role that an inserted or changed turn gets in each state, and the state behind it.
_ROLES, _NEXT = "uuau", (2, 2, 3, 2)
#: The cost of ending a conversation in each state: missing turns are inserted.
_END = (0, 2 * INSERT, INSERT, 0)
_BLANK = r"[ \t-\r]"

Costs = tuple[int, ...]


@cache
def _step(behind: Costs, role: str, fault: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a turn, up to a constant, and the best edits with the next state, by state.

    ``behind`` are the costs behind the turn. Edits are pairs of an initial and a role.
    """
    extra = TRUNCATED if fault == "t" else 0
    choices = [[(DELETE + behind[state], "D-", state)] for state in range(4)]
    for state in range(4) if fault in "-t" else ():
        if (role, state) in _KEEP:
            choices[state].append((extra + behind[_KEEP[role, state]], "K-", _KEEP[role, state]))
        choices[state].append((extra + CHANGE_ROLE + behind[_NEXT[state]], "R" + _ROLES[state], _NEXT[state]))
    costs = [min(choices[state])[0] for state in range(4)]
    for _ in range(3):  # turns inserted before this one; more than three never pay
        costs = [min(costs[state], INSERT + costs[_NEXT[state]]) for state in range(4)]
    for state in range(4):
        choices[state].append((INSERT + costs[_NEXT[state]], "I" + _ROLES[state], _NEXT[state]))

    def cheapest(state: int) -> tuple[str, int]:
        edit, after = min(choice[1:] for choice in choices[state] if choice[0] == costs[state])
        if edit[0] != "I":
            return edit, after
        more, after = cheapest(after)
        return edit + more, after

    return tuple(c - min(costs) for c in costs), tuple(map(cheapest, range(4)))


def _costs_before(roles: str, faults: str, behind: Costs) -> Costs:
    for turn in zip(reversed(roles), reversed(faults), strict=True):
        behind = _step(behind, *turn)[0]
    return behind


def _trace(roles: str, faults: str, behind: Costs, state: int) -> tuple[list[str], int]:
    """The edits of each turn of a chunk that is entered in ``state``, and the state behind it."""
    steps = []
    for turn in zip(reversed(roles), reversed(faults), strict=True):
        behind, edits = _step(behind, *turn)
        steps.append(edits)
    done = []
    for edits in reversed(steps):
        edit, state = edits[state]
        done.append(edit)
    return done, state


def _ending(state: int) -> str:
    """The turns to insert at the end of a conversation."""
    done = ""
    while _END[state]:
        done, state = done + "I" + _ROLES[state], _NEXT[state]
    return done


def _place_turns(conversations: DataFrame, id_col: str, folder: str) -> DataFrame:
    """Write all turns in order, each with its ``place``, and read them back.

    Turns are spread by range, so a very long conversation takes up many tasks.
    """
    rows = conversations.select(
        F.col(id_col).alias("conversation"), "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    # Equal turns are told apart by their row, so that any number of them can be spread.
    order = {"opening": F.substring("text", 1, 64), "hashed": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
    keys = ["conversation", "turn", "role", *order]
    ordered = rows.withColumns(order).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select(F.monotonically_increasing_id().alias("place"), *rows.columns).write.parquet(folder)
    return conversations.sparkSession.read.parquet(folder)


def _fault(first: Column) -> Column:
    """The first fault of a turn as a letter; ``first`` tells whether its role and text are new."""
    return (
        F.when(~F.col("text").rlike(_BLANK.replace("[", "[^")), "b")
        .when(~first, "d")
        .when(~F.col("text").rlike(rf"[.!?]{_BLANK}*+\z"), "t")
        .otherwise("-")
    )


def _chunks(turns: DataFrame) -> DataFrame:
    """One row per chunk: its ``first`` place and strings with a letter for each turn's role and fault."""
    new = turns.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    role = F.substring("role", 1, 1)
    coded = turns.join(new, "place", "left").select(
        "conversation", "place", F.when(role.isin("s", "u", "a"), role).otherwise("-").alias("role"), _fault(F.col("new").isNotNull()).alias("fault")
    )
    listed = coded.groupBy("conversation", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "fault"))).alias("turns")
    )
    around = Window.partitionBy("conversation").orderBy("chunk")
    return listed.select(
        "conversation",
        F.col("turns.place")[0].alias("first"),
        F.array_join("turns.role", "").alias("roles"),
        F.array_join("turns.fault", "").alias("faults"),
        F.lag("chunk").over(around).isNull().alias("opens"),
        F.lead("chunk").over(around).isNull().alias("ends"),
    )


def _schema(rows: DataFrame, *more: str) -> str:
    return ", ".join([*(f"{name} {kind}" for name, kind in rows.dtypes), *more])


def _follow(chunks: DataFrame, table: str, order: Column, into: str) -> DataFrame:
    """Walk over each conversation's chunks, from 0 on: ``into`` is where a chunk is reached, ``table`` leads from there on."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, at = object(), 0
        for batch in batches:
            reached = []
            for key, leads in zip(batch["conversation"], batch[table], strict=True):
                key = None if pd.isna(key) else key
                now, at = key, at if key == now else 0
                reached.append(at)
                at = int(leads[at])
            yield batch.assign(**{into: np.array(reached, np.int32)})

    ordered = chunks.repartition("conversation").sortWithinPartitions("conversation", order)
    return ordered.mapInPandas(walk, _schema(chunks, f"{into} int"))


def _with_costs_behind(chunks: DataFrame) -> tuple[DataFrame, list[Costs]]:
    """Number the costs behind each chunk of longer conversations, and list all cost vectors."""
    known = [_END]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[_costs_before(r, f, b) for b in known] for r, f in zip(batch["roles"], batch["faults"], strict=True)]
            yield batch.assign(ahead=found)

    while True:
        runs = materialise(chunks.mapInPandas(run, _schema(chunks, "ahead array<array<int>>")))
        found = {tuple(r[0]) for r in runs.select(F.explode("ahead")).distinct().collect()}  # 30 at most
        if found <= set(known):
            break
        known = [*known, *sorted(found - set(known))]
    numbers = F.array(*(F.array(*map(F.lit, costs)) for costs in known))
    answers = F.transform("ahead", lambda costs: F.array_position(numbers, costs).cast("int") - 1)
    return _follow(runs.withColumn("ahead", answers), "ahead", F.desc("first"), "behind").drop("ahead"), known


def _with_states(chunks: DataFrame, known: list[Costs]) -> DataFrame:
    """Add the state in which each chunk is entered."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = zip(batch["roles"], batch["faults"], batch["behind"], strict=True)
            yield batch.assign(exits=[[_trace(r, f, known[b], state)[1] for state in range(4)] for r, f, b in turns])

    spread = chunks.repartition("first")
    return _follow(spread.mapInPandas(run, _schema(chunks, "exits array<int>")), "exits", F.asc("first"), "state").drop("exits")


def _edits(chunks: DataFrame, known: list[Costs]) -> DataFrame:
    """The fault and edits of every turn, by place."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, edits = [], []
            for c in batch.itertuples():
                done, state = _trace(c.roles, c.faults, known[c.behind], c.state)
                done[-1] += _ending(state) if c.ends else ""
                edits += done
                places.append(np.arange(c.first, c.first + len(done)))
            if places:
                yield pd.DataFrame({"place": np.concatenate(places), "fault": list("".join(batch["faults"])), "edits": edits})

    return chunks.mapInPandas(run, "place long, fault string, edits string")


def repair_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """All turns of ``conversations`` (id, turn, role, text) with their faults and edits, and the inserted ones.

    ``edit`` is K (keep), R (new role), D (delete) or I (insert), ``fault`` is ``-`` or the initial of blank,
    duplicate or truncated, ``repaired_role`` the role that a turn has now. Turns of a
    conversation follow ``place`` and ``step``.
    """
    turns = _place_turns(conversations, id_col, work_dir(conversations.sparkSession, "turns"))
    chunks = materialise(_chunks(turns))
    whole = F.col("opens") & F.col("ends")
    longer, known = _with_costs_behind(chunks.filter(~whole))
    start = {"behind": F.lit(0), "state": F.lit(0)}
    all_chunks = chunks.filter(whole).withColumns(start).unionByName(_with_states(longer, known))
    edited = turns.join(_edits(all_chunks, known), "place")
    steps = edited.select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), 1)).alias("step", "done"))
    edit, role = F.substring("done", 1, 1), F.substring("done", 2, 1)
    inserted = edit == "I"
    unless = lambda name: F.when(~inserted, F.col(name)).alias(name)
    return steps.select(
        "conversation",
        "place",
        "step",
        edit.alias("edit"),
        unless("fault"),
        unless("turn"),
        unless("role"),
        F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role")).alias("repaired_role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


class _Summary:
    """Counts and digest of one conversation, whose turns pass one after the other."""

    def __init__(self) -> None:
        self.turns, self.first, self.last = 0, None, None
        self.faults, self.illegal, self.before = dict.fromkeys("bdt-", 0), 0, None
        self.cost, self.audit, self.left, self.digest = 0, [], 0, hashlib.sha256()

    def add(self, turn: int | None, edit: str, fault: str, role: str, repaired_role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "R": CHANGE_ROLE, "K": 0}[edit]
        if edit != "I":
            self.faults[fault] += 1
            self.cost += TRUNCATED if fault == "t" and edit != "D" else 0
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.first, self.last = self.turns + 1, turn if self.turns == 0 else self.first, turn
        if edit != "D":
            self.digest.update(("\n" if self.left else "").encode() + f"{repaired_role}:{text}".encode())
            self.left += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *(self.faults[f] for f in "bdt"), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _rows(done: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(done, columns=["conversation", *_COLUMNS], dtype=object)


_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost, the initials of all edits and a digest of what is left.

    Turns pass through one after the other, so a very long conversation needs no more memory than its edits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, summary = None, None
        for batch in batches:
            done = []
            numbers = [None if pd.isna(turn) else int(turn) for turn in batch["turn"]]
            others = (batch[c] for c in ("edit", "fault", "role", "repaired_role", "text"))
            for key, *turn in zip(batch["conversation"], numbers, *others, strict=True):
                key = None if pd.isna(key) else key
                if summary is None or key != now:
                    done += [(now, *summary.row())] if summary else []
                    now, summary = key, _Summary()
                summary.add(*turn)
            yield _rows(done)
        yield _rows([(now, *summary.row())] if summary else [])

    kind = repaired.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, " + ", ".join(f"{c} long" for c in _COLUMNS[:6]) + ", audit string, repaired_sha256 string"
    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
    # Turn numbers travel as text: a column of whole numbers with nulls would lose digits in pandas.
    return ordered.withColumn("turn", F.col("turn").cast("string")).mapInPandas(read, schema)
