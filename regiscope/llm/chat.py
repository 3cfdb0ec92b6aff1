"""Format chat records of any known layout as training text with a loss mask.

Chat data come as prompt and completion, as instruction and output, as nested
message lists, or as one row per turn. The layout shows in the field names: the
hash of a record's nested field paths is its fingerprint, and a declarative
mapping for that fingerprint says where roles and texts lie. Canonical turns
(conversation, place, role, text) are then written with one template.

Each turn becomes ``<|role|>text<|end|>``. Where a text itself holds ``<|``, the
opening is written as ``<\\|``, and backslashes there are doubled, so that no text can
forge a turn and every text can be read back.

Turns are formatted row by row; a conversation is the run of its turns in order,
however many they are.

Defined results: null texts and roles are empty. Rows without a conversation id
belong to one conversation without an id. Rows with the same place are ordered
by role, then text, and all count. Further columns are left out. An unknown
layout raises an error that names its field paths. A table may hold records of
several layouts: each row then follows the one that most of its filled fields belong
to, and a row without any has no turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "<|end|>"
_ESCAPED = re.compile(r"<(\\+)\|")


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields below a type; ``[]`` stands for any element."""
    if isinstance(kind, T.StructType):
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: list[str]) -> str:
    """The hash that selects a mapping."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, text path) for fields that are one turn each.
    ``messages`` names an array with its role and text fields. ``row`` names
    the place, role and text columns of tables with one row per turn.
    """

    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    row: tuple[str, str, str] | None = None

    @property
    def paths(self) -> list[str]:
        """The field paths that records of this layout have."""
        if self.messages:
            field, *inner = self.messages
            return [f"{field}[].{name}" for name in inner]
        return list(self.row or (path for _, path in self.turns))

    @property
    def filled(self) -> Column:
        """How many of a record's fields for this layout aren't null."""
        fields = [self.messages[0]] * 2 if self.messages else self.paths
        return sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))

    @property
    def turn_list(self) -> Column:
        """A record's turns as an array of (place, role, text); texts that are null where a field is one turn don't count."""
        if self.row:
            place, role, text = self.row
            return F.array(F.struct(F.col(place).cast("long").alias("place"), F.col(role).alias("role"), F.col(text).alias("text")))
        if self.messages:
            field, role, text = self.messages
            turns = F.col(field)
        else:
            role, text = "role", "text"
            fields = (F.struct(F.lit(name).alias("role"), F.col(path).alias("text")) for name, path in self.turns)
            turns = F.filter(F.array(*fields), lambda t: t["text"].isNotNull())
        return F.transform(turns, lambda t, i: F.struct(i.cast("long").alias("place"), t[role].alias("role"), t[text].alias("text")))


#: Known layouts by fingerprint of their field paths, the conversation id left out.
LAYOUTS = {
    fingerprint(layout.paths): layout
    for layout in (
        Layout(row=("turn", "role", "text")),
        Layout(turns=(("user", "prompt"), ("assistant", "completion"))),
        Layout(turns=(("user", "prompt"), ("assistant", "response"))),
        Layout(turns=(("user", "instruction"), ("assistant", "output"))),
        Layout(turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
        Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
        Layout(messages=("messages", "role", "content")),
        Layout(messages=("conversations", "from", "value")),
    )
}
#: Other names of the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layouts_of(paths: list[str], layouts: Mapping[str, Layout] = LAYOUTS) -> list[Layout]:
    """The layout with the fingerprint of ``paths``, or else all whose fields are there, those with most fields first."""
    if exact := layouts.get(fingerprint(paths)):
        return [exact]
    fitting = [layout for layout in layouts.values() if set(layout.paths) <= set(paths)]
    if not fitting:
        raise ValueError(f"no layout for records with the fields {', '.join(paths)}")
    return sorted(fitting, key=lambda layout: -len(layout.paths))


def canonical_turns(records: DataFrame, id_col: str = "conv_id", layouts: Mapping[str, Layout] = LAYOUTS) -> DataFrame:
    """Rows (conversation, place, role, text) of records in any known layouts."""
    found = layouts_of(field_paths(records.drop(id_col).schema), layouts)
    key = F.col(id_col).alias("conversation")
    if len(found) == 1 and found[0].row:
        place, role, text = found[0].row
        rows = records.select(key, F.col(place).cast("long").alias("place"), F.col(role).alias("role"), F.col(text).alias("text"))
    else:
        most, turns = F.greatest(*(layout.filled for layout in found), F.lit(1)), F.lit(None)
        for layout in reversed(found):
            turns = F.when(layout.filled == most, layout.turn_list).otherwise(turns)
        rows = records.select(key, F.inline(turns))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    role = F.coalesce("role", F.lit(""))
    return rows.select("conversation", "place", F.coalesce(names[role], role).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _escaped(text: Column) -> Column:
    """``<``, backslashes, ``|`` gets one more backslash; nothing else changes."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Add to each turn its ``formatted`` text and its loss span.

    The span (``loss_start``, ``loss_chars``, in characters of ``formatted``)
    covers the texts of ``learned_role``; it is empty for other roles.
    """
    opening = F.concat(F.lit("<|"), _escaped(F.regexp_replace("role", r"([\\>])", r"\\$1")), F.lit("|>"))
    body, learned = _escaped(F.col("text")), F.col("role") == learned_role
    return turns.withColumns(
        {
            "formatted": F.concat(opening, body, F.lit(END)),
            "loss_start": F.length(opening),
            "loss_chars": F.when(learned, F.length(body)).otherwise(0),
        }
    )


def unescape(text: str) -> str:
    """A text as it was before formatting."""
    return _ESCAPED.sub(lambda m: f"<{m[1][1:]}|", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of one formatted turn."""
    role, text = formatted[2 : -len(END)].split("|>", 1)
    return re.sub(r"\\([\\>])", r"\1", unescape(role)), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and reduce each to counts and digests.

    A conversation's turns pass through one after the other, so a very long one
    needs no more memory than a short one.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, row = object(), None
        for batch in batches:
            done = []
            columns = ("conversation", "formatted", "loss_start", "loss_chars")
            for key, text, start, size in zip(*(batch[c] for c in columns), strict=True):
                key = None if pd.isna(key) else key
                if row is None or key != now:
                    done += [row] if row else []
                    now, row = key, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, plain = read_turn(text)
                learned = unescape(text[start : start + size])
                row[1] += 1
                row[2].update(f"{role}\n{plain}\n".encode())
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[5] += len(text)
            yield _digest_rows(done)
        yield _digest_rows([row] if row else [])

    order = ("conversation", "place", "role", "text")
    kind = formatted.schema["conversation"].dataType.simpleString()
    return (
        formatted.repartition("conversation")
        .sortWithinPartitions(*order)
        .select("conversation", "formatted", "loss_start", "loss_chars")
        .mapInPandas(
            read,
            f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


def _digest_rows(rows: list) -> pd.DataFrame:
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    done = [[k, n, turns.hexdigest(), size, loss.hexdigest(), chars] for k, n, turns, size, loss, chars in rows]
    out = pd.DataFrame(done, columns=names)
    return out.astype({"conversation": object, "n_turns": "int64", "loss_chars": "int64", "formatted_chars": "int64"})
