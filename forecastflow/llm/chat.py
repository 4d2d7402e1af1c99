"""Chat formatting: any known record layout to canonical turns, turns to training text and back.

Records of instruction and chat data come in many layouts. The set of nested
field paths that a record has is hashed to a fingerprint, and the fingerprint
selects a mapping: a declaration of where roles and texts lie. Every mapping
yields the same turns, an array of (role, text).

Turns are written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Control strings inside texts and roles get a
backslash after their first character, and one more if they had some already,
so removing one restores the text exactly.

Null roles and texts become empty. Turns that tie on their number are ordered
by role, then text; repeated rows stay. A record of unknown layout gets null
turns, next to its fingerprint. Fields that no mapping names are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character, < or [, in the control strings of common chat templates.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"


@dataclass(frozen=True)
class ListLayout:
    """Turns are the elements of a list; ``role`` and ``text`` name their fields, ``names`` renames roles."""

    items: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"$.{self.items}[0].{self.role}", f"$.{self.items}[0].{self.text}"]

    def turns(self, record: Column) -> Column:
        items = F.try_variant_get(record, f"$.{self.items}", f"array<struct<`{self.role}`:string,`{self.text}`:string>>")

        def turn(item: Column) -> Column:
            role = F.coalesce(item[self.role], F.lit(""))
            for name, canonical in self.names.items():
                role = F.when(item[self.role] == name, canonical).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(items, turn)


@dataclass(frozen=True)
class FieldLayout:
    """Every turn has fields of its own: ``fields`` maps roles, in order, to field names.

    The fields of one turn are joined by an empty line. Turns without text are left out.
    """

    fields: dict[str, tuple[str, ...]]

    def paths(self) -> list[str]:
        return [f"$.{name}" for names in self.fields.values() for name in names]

    def turns(self, record: Column) -> Column:
        text = lambda name: F.nullif(F.try_variant_get(record, f"$.{name}", "string"), F.lit(""))
        turns = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(text, names)).alias("text"))
                 for role, names in self.fields.items()]
        return F.filter(F.array(*turns), lambda turn: turn["text"] != "")


LAYOUTS = (
    ListLayout("messages", "role", "content"),
    ListLayout("messages", "role", "text"),
    ListLayout("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    FieldLayout({"user": ("instruction", "input"), "assistant": ("output",)}),
    FieldLayout({"user": ("instruction",), "assistant": ("output",)}),
    FieldLayout({"user": ("instruction", "context"), "assistant": ("response",)}),
    FieldLayout({"system": ("system_prompt",), "user": ("question",), "assistant": ("response",)}),
    FieldLayout({"user": ("question",), "assistant": ("answer",)}),
    FieldLayout({"user": ("prompt",), "assistant": ("completion",)}),
    FieldLayout({"user": ("prompt",), "assistant": ("response",)}),
)


def fingerprint(paths: list[Column]) -> Column:
    """Hash of the field paths that are not null."""
    return F.xxhash64(F.concat_ws("\n", *paths))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple = LAYOUTS) -> DataFrame:
    """``records`` with columns ``layout`` (fingerprint) and ``turns`` for the variant column ``record``.

    Existing columns of these two names are replaced.
    """
    value = F.col(record)
    known = sorted({path for layout in layouts for path in layout.paths()})
    present = [F.when(F.try_variant_get(value, path, "variant").isNotNull(), F.lit(path)) for path in known]
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        expected = fingerprint([F.lit(path) for path in sorted(layout.paths())])
        turns = F.when(F.col("layout") == expected, layout.turns(value)).otherwise(turns)
    return records.withColumn("layout", fingerprint(present)).withColumn("turns", turns)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation (conv_id, record) of a table with a row per turn (conv_id, turn, role, text)."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL}))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL}))", "$1$2")


def formatted(turns: Column, learned: str = "assistant") -> Column:
    """A struct of the training ``text`` and its ``loss`` mask.

    The mask has a struct (start, length) for the text of every turn of the
    role ``learned``. It counts UTF-8 bytes, so reading a masked piece takes
    no longer for being far into the text.
    """
    one_line = lambda role: F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    parts = F.transform(turns, lambda turn: F.struct(
        F.concat(F.lit(START), escaped(one_line(turn["role"])), F.lit("\n")).alias("head"),
        escaped(turn["text"]).alias("body"), (turn["role"] == learned).alias("learned")))

    def mask(state: Column, part: Column) -> Column:
        start, length = state["at"] + F.octet_length(part["head"]), F.octet_length(part["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(part["learned"], F.array_append(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    text = F.array_join(F.transform(parts, lambda part: F.concat(part["head"], part["body"], F.lit(END))), "")
    return F.struct(text.alias("text"), F.aggregate(parts, empty, mask, lambda state: state["loss"]).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)

    def turn(part: Column) -> Column:
        line_end = F.instr(part, "\n")
        role = unescaped(F.substring(part, F.lit(len(START) + 1), line_end - len(START) - 1))
        return F.struct(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescaped(F.substring(part, line_end + 1, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_learned(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(loss, lambda span: unescaped(
        F.substring(text.cast("binary"), span["start"] + 1, span["length"]).cast("string")))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Formats every conversation and reports what can be read back from the formatted text.

    The digests let two versions of a template be compared without their texts.
    """
    chats = canonical_turns(conversation_records(rows)).select("conv_id", formatted(F.col("turns")).alias("chat"))
    back = chats.select("conv_id", F.length("chat.text").alias("formatted_chars"), read_turns(F.col("chat.text")).alias("turns"),
                        F.array_join(read_learned(F.col("chat.text"), F.col("chat.loss")), "").alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
