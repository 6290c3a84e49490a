"""Chat records of many layouts as one training format.

The paths of all nested fields that a record fills are hashed to a fingerprint. It selects the
mapping that turns the record into canonical turns (role, text), which a template then writes out.
Everything is built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
BEGIN, END = "<|turn|>", "<|end|>\n"
#: What control strings of common chat templates look like after their first sign.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>|/?(?:bos|eos|pad|unk)>|(?:start|end)_of_turn>)"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "prompter": "user"}


@dataclass(frozen=True)
class ListLayout:
    """Turns stand in a list column, each with a role and a text field."""

    column: str
    role: str
    text: str

    def paths(self) -> tuple[list[str], list[str]]:
        """Fields a record must fill, and fields it may."""
        return [], [f"{self.column}[].{self.role}", f"{self.column}[].{self.text}"]

    def turns(self) -> Column:
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        role = lambda x: F.coalesce(known[F.lower(x[self.role])], x[self.role], F.lit(""))
        text = lambda x: F.coalesce(x[self.text], F.lit(""))
        return F.transform(self.column, lambda x: F.struct(role(x).alias("role"), text(x).alias("text")))


@dataclass(frozen=True)
class FieldLayout:
    """Turns stand in columns of their own; ``may`` are columns that can be missing.

    ``parts`` lists a role and the columns whose texts, joined by a blank line, it says.
    """

    parts: tuple[tuple[str, tuple[str, ...]], ...]
    may: tuple[str, ...] = ()

    def paths(self) -> tuple[list[str], list[str]]:
        return [c for _, columns in self.parts for c in columns if c not in self.may], list(self.may)

    def turns(self) -> Column:
        said = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *columns).alias("text"), F.coalesce(*columns).isNotNull().alias("there")) for role, columns in self.parts]
        return F.transform(F.filter(F.array(*said), lambda x: x["there"]), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))


_SYSTEM = ("system", ("system",))
LAYOUTS = {
    "messages": ListLayout("messages", "role", "content"),
    "conversations": ListLayout("conversations", "from", "value"),
    "prompt-response": FieldLayout((_SYSTEM, ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    "prompt-completion": FieldLayout((_SYSTEM, ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    "question-answer": FieldLayout((_SYSTEM, ("user", ("question",)), ("assistant", ("answer",))), ("system",)),
    "instruction": FieldLayout((_SYSTEM, ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")),
}


def _some_filled(column: str, field: str) -> Column:
    return F.coalesce(F.exists(column, lambda x: x[field].isNotNull()), F.lit(False))


def _filled(schema: T.StructType) -> dict[str, Column]:
    """For each text field of a schema, up to one list deep: its path, and whether a record fills it."""
    found = {}
    for field in schema:
        kind = field.dataType
        if isinstance(kind, T.StringType):
            found[field.name] = F.col(f"`{field.name}`").isNotNull()
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            for inner in kind.elementType:
                if isinstance(inner.dataType, T.StringType):
                    found[f"{field.name}[].{inner.name}"] = _some_filled(f"`{field.name}`", inner.name)
    return found


def canonical(records: DataFrame, layouts: dict[str, ListLayout | FieldLayout] = LAYOUTS) -> DataFrame:
    """``records`` with the layout found for each (column ``layout``) and its ``turns``.

    Columns that no layout knows are ignored. A record whose filled fields fit no layout gets a null
    layout and no turns; null roles and texts of a turn become empty.
    """
    filled = _filled(records.schema)
    known = sorted({p for x in layouts.values() for part in x.paths() for p in part} & filled.keys())
    fingerprint = F.xxhash64(F.concat_ws("|", *[F.when(filled[p], p) for p in known]))
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for name, each in layouts.items():
        must, may = each.paths()
        if not set(must) <= filled.keys() or isinstance(each, ListLayout) and not set(may) <= filled.keys():
            continue
        may = [p for p in may if p in filled]
        sets = [sorted([*must, *extra]) for n in range(len(may) + 1) for extra in combinations(may, n)]
        fits = fingerprint.isin(*[F.xxhash64(F.lit("|".join(paths))) for paths in sets if paths])
        if isinstance(each, FieldLayout):
            missing = [c for c in each.may if c not in filled]
            each = FieldLayout(tuple((r, tuple(c for c in cs if c not in missing)) for r, cs in each.parts if set(cs) - set(missing)))
        layout, turns = F.when(fits, name).otherwise(layout), F.when(fits, each.turns()).otherwise(turns)
    return records.withColumns({"layout": layout, "turns": turns})


def escaped(text: Column) -> Column:
    """Break up control strings: their first sign gets one more tilde behind it."""
    return F.regexp_replace(text, rf"([<\[])(~*){_CONTROL}", "$1~$2")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, rf"([<\[])~(~*){_CONTROL}", "$1$2")


def formatted(turns: Column) -> Column:
    """The template's output in segments: array of struct<text, loss>.

    Joined, the segments are the training text; those with ``loss`` are what a model learns to say,
    the texts of all assistant turns.
    """

    def write(turn: Column) -> Column:
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        said = F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss"))
        return F.array(mark(F.concat(F.lit(BEGIN), F.url_encode(turn["role"]), F.lit("\n"))), said, mark(F.lit(END)))

    return F.flatten(F.transform(turns, write))


def parsed(text: Column) -> Column:
    """Turns read back from the training text."""

    def read(part: Column) -> Column:
        halves = F.split(part, "\n", 2)
        said = F.substring(halves[1], F.lit(1), F.length(halves[1]) - len(END))
        return F.struct(F.url_decode(halves[0]).alias("role"), unescaped(said).alias("text"))

    parts = F.split(text, BEGIN.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), read)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows of conv_id, turn, role and text, in order of turn.

    Null turns come first; rows with equal turns follow the order of role and text.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    content = F.transform(said, lambda x: F.struct(x["role"].alias("role"), F.coalesce(x["text"], F.lit("")).alias("content")))
    return rows.groupBy("conv_id").agg(content.alias("messages"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the output.

    Returns conv_id, n_turns, turns_sha256 (of role and text of each turn, each ended by a line
    break), loss_chars and loss_sha256 (of all text to learn, joined) and formatted_chars.
    """
    parts = canonical(conversation_records(rows)).select("conv_id", formatted(F.col("turns")).alias("parts"))
    output = parts.select("conv_id", "parts", F.array_join(F.transform("parts", lambda x: x["text"]), "").alias("output"))
    loss = F.transform(F.filter("parts", lambda x: x["loss"]), lambda x: unescaped(x["text"]))
    read = output.select("conv_id", "output", parsed(F.col("output")).alias("turns"), F.array_join(loss, "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("output").cast("long").alias("formatted_chars"),
    )
