r"""Chat records of many layouts as training text with a loss mask.

Records come as prompt and response, instruction, input and output, or lists of messages,
often mixed in one table. Each row's layout is recognised by a fingerprint, a hash of the
nested field paths that it fills, and the fingerprint selects a declarative mapping to
canonical turns of role and text. Rows whose fingerprint is unknown get null results.

A turn is written as <|role|>text<|end|>. Inside roles and texts a backslash is doubled,
and the first character of anything that a chat template could take for a control string
becomes a backslash and a letter, so texts can neither forge turns nor lose a character.
The mask has, for each turn, how many characters to skip and then how many to learn from;
only what assistants say is learned.

All of it is DataFrame functions. Null roles and texts count as empty. Columns that no
layout names are ignored for the fingerprint and pass through.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEARNED_ROLES = ("assistant",)
END = "<|end|>"
#: First characters of control strings, where they are to be escaped, and the letters that stand for them.
ESCAPES = (("<", r"<(?=\||/?s>)", "l"), ("|", r"\|(?=>)", "p"), ("[", r"\[(?=/?INST\])", "b"))
#: Other names of the three roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Either a list of messages with its role and text fields, or single fields with their roles."""

    messages: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> dict[str, list[str]]:
        """The nested field paths of every top-level field."""
        if self.messages:
            name, role, text = self.messages
            return {name: sorted([f"{name}[].{role}", f"{name}[].{text}"])}
        return {name: [name] for name, _ in self.fields}


LAYOUTS = (
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value")),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
)


def _path_list(paths: dict[str, list[str]]) -> str:
    return "\n".join(path for name in sorted(paths) for path in paths[name])


def fingerprint(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the nested paths under the fields that a row fills, among those that layouts name."""
    known = {name for layout in layouts for name in layout.paths()}
    parts = []
    for field in sorted((f for f in schema if f.name in known), key=lambda f: f.name):
        paths = [field.name]
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            paths = sorted(f"{field.name}[].{inner}" for inner in field.dataType.elementType.names)
        parts.append(F.when(F.col(f"`{field.name}`").isNotNull(), F.lit("\n".join(paths))))
    return F.md5(F.concat_ws("\n", *parts)) if parts else F.lit("")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _message_turns(layout: Layout) -> Column:
    """Turns of a list of messages, with the roles' common names."""
    name, role, text = layout.messages
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.transform(F.col(f"`{name}`"), lambda m: _turn(F.coalesce(names[m[role]], m[role]), m[text]))


def canonical_turns(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a row, by the mapping that its fingerprint selects."""
    found, mark = F.lit(None).cast("array<struct<role:string,text:string>>"), fingerprint(schema, layouts)
    for layout in layouts:
        if not set(layout.paths()) <= set(schema.names):
            continue
        if layout.messages:
            name, role, text = layout.messages
            kind = schema[name].dataType
            if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType) or {role, text} - set(kind.elementType.names):
                continue
            turns = _message_turns(layout)
        else:
            turns = F.array(*(_turn(F.lit(role), F.col(f"`{name}`")) for name, role in layout.fields))
        found = F.when(mark == hashlib.md5(_path_list(layout.paths()).encode()).hexdigest(), turns).otherwise(found)
    return found


def escape(text: Column) -> Column:
    """Rewrite backslashes and control strings so that `unescape` gives the text back."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for _, pattern, letter in ESCAPES:
        text = F.regexp_replace(text, pattern, rf"\\{letter}")
    return text


def unescape(text: Column) -> Column:
    """Undo `escape`: doubled backslashes part the text, and between them the letters are read."""

    def read(part: Column) -> Column:
        for character, _, letter in ESCAPES:
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(character))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), read), "\\")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add `formatted`, the training text, and `mask`, per turn the characters to skip and then to learn from."""
    pieces = F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("head"), escape(t["text"]).alias("body"), t["role"].isin(*LEARNED_ROLES).alias("learn"),
    ))
    mask = lambda p: F.struct(F.length(p["head"]).alias("skip"), F.when(p["learn"], F.length(p["body"])).otherwise(0).alias("take"))
    return (
        records.withColumn("_turns", canonical_turns(records.schema, layouts)).withColumn("_pieces", pieces)
        .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""))
        .withColumn("mask", F.transform("_pieces", mask)).drop("_turns", "_pieces")
    )


def read_turns(formatted: Column, mask: Column) -> Column:
    """The turns of a training text: role, text and, for learned turns, the text under the mask."""
    pieces = F.split(formatted, r"<\|end\|>", -1)

    def read(piece: Column, span: Column) -> Column:
        rest = F.substr(piece, F.lit(3))
        role = F.substring_index(rest, "|>", 1)
        return F.struct(
            unescape(role).alias("role"), unescape(F.substr(rest, F.length(role) + 3)).alias("text"),
            unescape(F.substr(piece, span["skip"] + 1, span["take"])).alias("learned"),
        )

    return F.zip_with(F.slice(pieces, 1, F.size(mask)), mask, read)


def records_from_turns(conversations: DataFrame) -> DataFrame:
    """One record of messages per conversation from a table of turns (conv_id, turn, role, text)."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))).alias("messages")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the training text."""
    formatted = format_chats(records_from_turns(conversations))
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), F.col("mask"))).withColumn("learned", F.array_join("turns.learned", ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
