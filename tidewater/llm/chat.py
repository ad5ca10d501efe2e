"""Chat records of many layouts as training text with marked turns.

A record's fingerprint is a hash of its nested field paths, whatever the values and their
types. It selects a declarative mapping that turns the record into canonical turns. These
are written with control marks; where a text holds such a mark itself, or one of another
common template, it is escaped so that reading the text back gives it unchanged.

Only DataFrame functions are used; records never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Openings of control strings: of the marks above, and of other templates. An escape puts one
#: more backslash after the first letter, and reading back takes one away.
_ESCAPED = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>|/?think>|[｜])"
_READ = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>|/?think>|[｜])"

TURNS_TYPE = "array<struct<role: string, text: string>>"

#: Mappings by layout: an example record with all paths, and its turns. A pair is a fixed role
#: and the paths whose texts are joined by line ends; a list goes with the names of the fields.
LAYOUTS = {
    "messages": ('{"messages": [{"role": "", "content": ""}]}', ("$.messages", "role", "content")),
    "no_messages": ('{"messages": []}', ("$.messages", "role", "content")),
    "exchange": ('{"conversations": [{"from": "", "value": ""}]}', ("$.conversations", "from", "value")),
    "prompt": ('{"prompt": "", "response": ""}', [("user", ["$.prompt"]), ("assistant", ["$.response"])]),
    "completion": ('{"prompt": "", "completion": ""}', [("user", ["$.prompt"]), ("assistant", ["$.completion"])]),
    "instruction": ('{"instruction": "", "output": ""}', [("user", ["$.instruction"]), ("assistant", ["$.output"])]),
    "instruction_input": ('{"instruction": "", "input": "", "output": ""}', [("user", ["$.instruction", "$.input"]), ("assistant", ["$.output"])]),
    "question": ('{"system": "", "question": "", "answer": ""}', [("system", ["$.system"]), ("user", ["$.question"]), ("assistant", ["$.answer"])]),
}

#: Names that other sources give to the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT record."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\(\d+,\s*\d+\))?", "")
    return F.xxhash64(paths)


def _turns(record: Column, mapping: tuple | list) -> Column:
    if isinstance(mapping, tuple):
        path, role, text = mapping
        items = F.variant_get(record, path, f"array<struct<`{role}`: string, `{text}`: string>>")
        known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        named = (lambda x: F.coalesce(F.element_at(known, x), x)) if role == "from" else (lambda x: x)
        return F.transform(items, lambda x: F.struct(F.coalesce(named(x[role]), F.lit("")).alias("role"), F.coalesce(x[text], F.lit("")).alias("text")))
    texts = [(role, [F.variant_get(record, path, "string") for path in paths]) for role, paths in mapping]
    return F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *parts).alias("text")) for role, parts in texts))


def canonical(records: DataFrame) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` taken from the VARIANT column ``record``.

    Both are null for null records and for layouts without a mapping. Null texts and roles are
    empty. Columns of these names are replaced.
    """
    record, mark = F.col("record"), fingerprint(F.col("record"))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS_TYPE)
    for name, (example, mapping) in LAYOUTS.items():
        known = fingerprint(F.parse_json(F.lit(example)))
        layout = F.when(mark == known, F.lit(name)).otherwise(layout)
        turns = F.when(F.col("layout") == name, _turns(record, mapping)).otherwise(turns)
    return records.drop("layout", "turns").withColumn("layout", layout).withColumn("turns", turns)


def gather(rows: DataFrame) -> DataFrame:
    """One record of the messages layout for each conv_id of ``rows`` (conv_id, turn, role, text).

    Turns are ordered by number; those with the same number by role and text, so repeated rows
    follow each other. A training example is one row, and so is a conversation here.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))))
    messages = F.transform(turns, lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _READ, "$1$2")


def render(records: DataFrame) -> DataFrame:
    """``records`` with ``segments``: the training text in pieces, each with its place under the loss.

    Joined without anything between, the segments give the text. The loss covers the texts of
    the assistant's turns and no marks.
    """

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        parts = ((head, F.lit(False)), (escape(turn["text"]), turn["role"] == "assistant"), (F.lit(END + "\n"), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return records.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def rendered_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a rendered text."""
    ends = F.split(text, r"<\|end\|>\n", -1)
    parts = F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda x: F.split(x, r"<\|turn\|>|<\|text\|>", -1))
    return F.transform(parts, lambda x: F.struct(unescape(x[1]).alias("role"), unescape(x[2]).alias("text")))


def read_loss(segments: Column) -> Column:
    """All text under the loss."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")
