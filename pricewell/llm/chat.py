"""Chat records of different layouts as one canonical, reversible training format.

A table read from mixed sources has the fields of every layout, most of them
null in a given row. The hash of the field paths that a row fills is its
fingerprint, and the fingerprint picks the declared mapping to canonical turns.

A formatted turn reads ``<turn>role<text>content</turn>`` and a line feed.
These markers, where a role or a text contains them, and backslashes are
escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Layout(NamedTuple):
    """One way to store a chat: the field paths a row fills and the turns they make.

    ``turns`` maps (role, path) pairs of plain fields, in order, or is one pair
    of paths below the same array, holding each message's role and text.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("messages", ("messages[].role",), ("messages[].content",), (("messages[].role", "messages[].content"),)),
    Layout(
        "conversations",
        ("conversations[].from",),
        ("conversations[].value",),
        (("conversations[].from", "conversations[].value"),),
        (("human", "user"), ("gpt", "assistant")),
    ),
    Layout("prompt_response", ("prompt", "response"), ("system",), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("prompt_completion", ("prompt", "completion"), ("system",), (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout(
        "instruction",
        ("instruction", "output"),
        ("system", "input"),
        (("system", "system"), ("user", "instruction\ninput"), ("assistant", "output")),
    ),
)
_MARKERS = r"(/?(?:turn|text)>)"
_TURNS = "array<struct<role:string,text:string>>"


def _has(schema: T.StructType, path: str) -> bool:
    """Whether ``schema`` has the field ``name`` or the array field ``name[].item``."""
    name, _, item = path.partition("[].")
    if name not in schema.names:
        return False
    kind = schema[name].dataType
    if not item:
        return isinstance(kind, T.StringType)
    return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and item in kind.elementType.names


def _filled(path: str) -> Column:
    name, _, item = path.partition("[].")
    if not item:
        return F.col(name).isNotNull()
    return F.coalesce(F.exists(F.col(name), lambda x: x[item].isNotNull()), F.lit(False))


def fingerprint(schema: T.StructType, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of the known field paths that a row fills, in alphabetical order."""
    known = sorted({p for x in layouts for p in (*x.required, *x.optional) if _has(schema, p)})
    return F.xxhash64(F.concat_ws("\n", *[F.when(_filled(p), F.lit(p)) for p in known]))


def _fingerprints(layout: Layout, schema: T.StructType) -> list[Column]:
    """The fingerprints of rows with every required path and any of the optional ones."""
    extra = [p for p in layout.optional if _has(schema, p)]
    chosen = [c for n in range(len(extra) + 1) for c in combinations(extra, n)]
    return [F.xxhash64(F.lit("\n".join(sorted({*layout.required, *c})))) for c in chosen]


def _turns(layout: Layout, schema: T.StructType) -> Column:
    role, path = layout.turns[0]
    if "[]." in role:
        array, _, role_field = role.partition("[].")
        text_field = path.partition("[].")[2]

        def turn(message: Column) -> Column:
            name = F.coalesce(message[role_field], F.lit(""))
            for given, canonical in layout.roles:
                name = F.when(message[role_field] == given, F.lit(canonical)).otherwise(name)
            text = message[text_field] if _has(schema, path) else F.lit(None)
            return F.struct(name.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

        return F.transform(F.filter(F.col(array), lambda m: m.isNotNull()), turn)
    found = []
    for role, path in layout.turns:
        fields = [F.col(p) for p in path.split("\n") if _has(schema, p)]
        if fields:
            text = F.concat_ws("\n", *fields)
            found.append(F.when(F.coalesce(*fields).isNotNull(), F.struct(F.lit(role).alias("role"), text.alias("text"))))
    return F.array_compact(F.array(*found))


def canonical_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``df`` with ``layout`` (its name) and ``turns`` (role and text of each turn, in order).

    Fields outside the layouts do not matter. A row whose filled fields match
    no layout, an empty list of messages included, gets null for both. Null
    texts and roles within a list of messages are empty texts; null messages
    are left out.
    """
    schema, row = df.schema, fingerprint(df.schema, layouts)
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in layouts:
        if all(_has(schema, p) for p in layout.required):
            matches = row.isin(*_fingerprints(layout, schema))
            name = F.when(matches, F.lit(layout.name)).otherwise(name)
            turns = F.when(matches, _turns(layout, schema).cast(_TURNS)).otherwise(turns)
    return df.withColumns({"layout": name, "turns": turns})


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<" + _MARKERS, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"<\\" + _MARKERS, "<$1"), F.lit("\\\\"), F.lit("\\"))


def format_chats(df: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``df`` with ``formatted`` and its loss mask, from the canonical ``turns``.

    ``segments`` cuts ``formatted`` into pieces, each with ``loss``: true for
    the texts of role ``learn_from``, false for markers and other turns. No
    turns make an empty text, null turns a null one.
    """
    segments = F.flatten(
        F.transform(
            "turns",
            lambda turn: F.array(
                F.struct(
                    F.concat(F.lit("<turn>"), escape(turn["role"]), F.lit("<text>")).alias("text"),
                    F.lit(False).alias("loss"),
                ),
                F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("loss")),
                F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return df.withColumn("segments", segments).withColumn(
        "formatted", F.when(F.col("segments").isNotNull(), F.array_join(F.col("segments.text"), ""))
    )


def parse_chats(formatted: Column) -> Column:
    """The turns of a formatted text: the inverse of ``format_chats``."""
    blocks = F.split(formatted, "</turn>\n", -1)
    return F.transform(
        F.slice(blocks, F.lit(1), F.size(blocks) - F.lit(1)),
        lambda block: F.struct(
            unescape(F.substring_index(F.substring(block, len("<turn>") + 1, 1 << 30), "<text>", 1)).alias("role"),
            unescape(F.substring_index(block, "<text>", -1)).alias("text"),
        ),
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, and report what reads back from the output.

    ``rows`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    ties by role and text; repeated rows are turns of their own, and a null
    conv_id is a conversation like any other. All turns of a conversation meet
    in one row, as they make one training text.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content")
    )
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    done = format_chats(canonical_turns(chats)).select(
        "conv_id", "layout", "formatted", parse_chats(F.col("formatted")).alias("read"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    digest = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(digest.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
