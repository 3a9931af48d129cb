"""Formatting conversations for training, with any template, and finding each turn in the result.

The template is a black box that renders a list of turns.  Rendering the first turn, the first
two, and so on, and comparing each output with the one before shows where every turn stands.  A
template that changes what it wrote before is found out the same way; its conversations are
marked and get no spans, because training on them would mask the wrong text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrow import map_columns

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Control strings start with one of these; in texts a backslash stands before each.
_CONTROL = str.maketrans({c: "\\" + c for c in "\\#<:"})
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
ROWS = 256
HISTORY = 8


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: ``### role: text </turn>``, one turn after the other."""
    return "".join(f"### {role.translate(_CONTROL)}: {text.translate(_CONTROL)} </turn>\n" for role, text in turns)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def role_in(header: str) -> str:
    """The role in what the standard template writes before a text."""
    return unescape(header[len("### ") : -len(": ")])


@dataclass
class Formatted:
    """A rendered conversation.  Each span is (turn start, text start, text end, turn end)."""

    text: str
    spans: list[tuple[int, int, int, int]]
    rewrites_history: bool


def _located(turns: list[Turn], template: Template, history: int) -> Formatted:
    """Find every turn by rendering it after at most ``history`` turns before it."""
    text, now, spans = "", "", []
    for i, (role, _) in enumerate(turns):
        context = turns[max(0, i - history) : i]
        before = now if i <= history else template(context)
        now = template([*context, turns[i]])
        # Where two one-letter texts differ is where a turn's text begins; the rest follows it.
        a, b = (template([*context, (role, letter)]) for letter in "ab")
        start = next((k for k in range(len(before), min(len(a), len(b))) if a[k] != b[k]), None)
        if not now.startswith(before) or start is None or now[:start] != a[:start] or not now.endswith(a[start + 1 :]):
            return Formatted("", [], True)
        shift, end = len(text) - len(before), len(now) - (len(a) - start - 1)
        spans.append((len(text), start + shift, end + shift, len(now) + shift))
        text += now[len(before) :]
    return Formatted(text, spans, False)


def render(turns: list[Turn], template: Template) -> Formatted:
    """Render a conversation and find its turns.

    A long conversation is first put together from turns rendered after a short history each,
    which takes time in proportion to its length.  That counts only if the template gives the
    same for the whole; otherwise every turn is rendered after all turns before it.
    """
    whole = template(turns)
    for history in (HISTORY, len(turns)):
        found = _located(turns, template, history)
        if not found.rewrites_history and found.text == whole:
            return found
        if len(turns) <= HISTORY:
            break
    return Formatted(whole, [], True)


def format_conversations(conversations: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, text, turns, rewrites_history.

    ``turns`` holds start, text_start, text_end and end of every turn in code points, and whether
    its text is in the loss mask, as those of ``trained_role`` are.  Turns are ordered by turn,
    those without a number last; ties by role and text, so repeated rows stand side by side and
    all count.  A missing role or text is empty; rows without conv_id form one conversation.
    Columns other than conv_id, turn, role and text are not read.
    """
    schema = (
        "conv_id long, text string, rewrites_history boolean,"
        " turns array<struct<start: int, text_start: int, text_end: int, end: int, trained: boolean>>"
    )
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def row(conv_id: int | None, turns: list[Turn]) -> dict:
        found = render(turns, template)
        names = ("start", "text_start", "text_end", "end")
        spans = [dict(zip(names, s, strict=True), trained=role == trained_role) for s, (role, _) in zip(found.spans, turns, strict=False)]
        return {"conv_id": conv_id, "text": found.text, "rewrites_history": found.rewrites_history, "turns": spans}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        done = []
        for conv_id, turns in groupby(rows, key=lambda r: r[0]):
            done.append(row(conv_id, [(role, text) for _, role, text in turns]))
            if len(done) == ROWS:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=arrow)

    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text")).repartition("conv_id")
    ordered = turns.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def read_back(text: str, turns: list[dict]) -> tuple[list[Turn], str]:
    """The turns of a conversation in the standard template, and all text in its loss mask."""
    found = [(role_in(text[t["start"] : t["text_start"]]), unescape(text[t["text_start"] : t["text_end"]])) for t in turns]
    return found, "".join(said for (_, said), t in zip(found, turns, strict=True) if t["trained"])


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation the size and digests of its turns and of its loss text, read back from the output."""

    def run(piece: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
        for text, turns in zip(piece.column("text").to_pylist(), piece.column("turns").to_pylist(), strict=True):
            found, loss = read_back(text, turns)
            out["n_turns"].append(len(found))
            out["turns_sha256"].append(sha256("".join(f"{role}\n{said}\n" for role, said in found).encode()).hexdigest())
            out["loss_chars"].append(len(loss))
            out["loss_sha256"].append(sha256(loss.encode()).hexdigest())
            out["formatted_chars"].append(len(text))
        return {"conv_id": piece.column("conv_id"), **out}

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_columns(format_conversations(conversations), run, schema)
