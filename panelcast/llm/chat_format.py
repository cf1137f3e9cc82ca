"""Chat conversations as training text, with a mask over what to learn.

The template is a black box: a function from a list of ``(role, text)`` turns
to a string. It is called on every prefix of a conversation. Where each output
continues the one before, the added part is the new turn's span. A template
that changes earlier output (one that drops old reasoning or adds a closing
mark, say) is detected, and spans then hold for the final text only where all
later outputs leave them as they were.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_END = "</turn>"
_PROBE = "\ue000"  # a private-use character that templates pass through
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:[^\\<]+|\\.|<(?!/turn>))*)</turn>\n", re.S)


def escape(text: str) -> str:
    """Make ``text`` free of the template's own marks."""
    return text.replace("\\", "\\\\").replace("###", "\\###").replace(_END, "\\" + _END)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def turn_template(turns: list[Turn]) -> str:
    """``### role: text</turn>`` on a line for each turn, texts escaped."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}{_END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`turn_template` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Span(NamedTuple):
    role: str
    start: int
    end: int
    text_start: int
    text_end: int


def locate_turns(turns: list[Turn], template: Template = turn_template) -> tuple[str, list[Span], bool]:
    """The formatted conversation, each turn's span in it, and whether the
    template rewrites history.

    A turn's text is found by formatting the same prefix with a probe in its
    place. A turn whose text the template drops or moves has an empty text
    span. Spans that a later turn changed are left out. Formatting every
    prefix takes time that grows with the square of the number of turns.
    """
    before, spans, rewrites = template([]) if turns else "", [], False
    for i, (role, text) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            same = len(os.path.commonprefix([before, now]))
            spans, rewrites = [s for s in spans if s.end <= same], True
            before = now[:same]
        start, end = len(before), len(now)
        head, found, tail = template([*turns[:i], (role, _PROBE)]).rpartition(_PROBE)
        inside = found and len(head) >= start and now.startswith(head) and now.endswith(tail) and len(head) + len(tail) <= end
        spans.append(Span(role, start, end, *((len(head), end - len(tail)) if inside else (end, end))))
        before = now
    return before, spans, rewrites


def _format(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                made = [locate_turns([(t["role"] or "", t["text"] or "") for t in c], template) for c in part.column("turns").to_pylist()]
                spans = pa.array([[s._asdict() for s in m[1]] for m in made], _SPANS)
                columns = [part.column("conv_id"), pa.array([m[0] for m in made], pa.string()), spans, pa.array([m[2] for m in made], pa.bool_())]
                yield pa.record_batch(columns, ["conv_id", "formatted", "spans", "rewrites"])

    return run


_PLACES = ("start", "end", "text_start", "text_end")
_SPANS = pa.list_(pa.struct([("role", pa.string()), *((n, pa.int64()) for n in _PLACES)]))


def format_conversations(conversations: DataFrame, template: Template = turn_template) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)``, one row per turn.

    Returns ``conv_id``, ``formatted``, ``spans`` (``role``, ``start``, ``end``,
    ``text_start`` and ``text_end`` of every turn, in characters) and
    ``rewrites``. Turns are ordered by ``turn``, nulls first; rows with the
    same number follow each other by role and text, and repeated rows all
    count. Null roles and texts are empty. Rows without a conversation id form
    one conversation. Other columns are ignored. A conversation is formatted
    in one task, since a template sees it whole.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    grouped = conversations.groupBy("conv_id").agg(turns)
    kind = ", ".join(f"{n}: long" for n in _PLACES)
    schema = f"conv_id long, formatted string, spans array<struct<role: string, {kind}>>, rewrites boolean"
    return grouped.select(F.col("conv_id").cast("long"), "turns").mapInArrow(_format(template), schema)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(batch.column(c) for c in ("conv_id", "formatted", "spans"))):
            text, turns = formatted.as_py(), read_turns(formatted.as_py())
            learn = [unescape(text[s["text_start"]: s["text_end"]]) for s in spans.as_py() if s["role"] == "assistant"]
            loss = "".join(learn)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((conv_id.as_py(), len(turns), _digest(whole), len(loss), _digest(loss), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)


def training_text_digests(conversations: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back.

    Per conversation: the number of turns and a digest of roles and texts as
    parsed from the output, and length and digest of the assistant's text,
    which is all that the loss covers.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(conversations).mapInArrow(_read_back, schema)
