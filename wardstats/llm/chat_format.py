"""Conversations rendered to training text with a loss mask, and read back from it.

The default template marks every turn with control strings. Where such a string occurs inside a turn's
own text, a backslash after its first character breaks it; reading back takes one backslash away, so any
text, with any number of backslashes, comes back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

from wardstats.llm.templates import Break, compile_template

TEMPLATE = (
    "{% for message in messages %}"
    "{% if message.role == 'user' %}<s>[INST] {{ message.text | escape }} [/INST]"
    "{% elif message.role == 'assistant' %} {% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}</s>"
    "{% endif %}{% endfor %}"
)
CONTROL_END = r"(?=/?(?:s>|INST\]|ROLE\]))"
PLAIN = re.compile(r"([<\[])(\\*)" + CONTROL_END)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL_END)
TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<text>.*?)</s>", re.S
)
PART_CHARS = 4_000_000  # a longer rendering continues in further parts
BATCH_CHARS = 16_000_000


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of each turn in a part that ``TEMPLATE`` rendered."""
    at = 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn starts at character {at}")
        at = m.end()
        kind = "text" if m["role"] is not None else m.lastgroup
        yield unescape(m["role"]) if kind == "text" else kind, unescape(m[kind])


def _parts(rendering: Iterable, limit: int) -> Iterator[tuple[str, list]]:
    """The rendering's text and the spans that a model generates, cut only between turns."""
    texts, spans, length = [], [], 0
    for chunk in rendering:
        if chunk is not Break:
            text, generated = chunk
            if generated:
                spans.append({"start": length, "end": length + len(text)})
            texts.append(text)
            length += len(text)
        elif length >= limit:
            yield "".join(texts), spans
            texts, spans, length = [], [], 0
    if length:
        yield "".join(texts), spans


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id``, ``part`` (int from 0), ``text`` and ``loss``, an array of ``start`` and ``end`` in ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A conversation's
    turns are ordered by ``turn`` (nulls first, then by role and text where turns tie) and rendered as they
    stream in, so its length isn't bounded by memory; one of over ``part_chars`` characters gets several
    parts, which continue each other. A null text or role counts as empty. The template sees ``messages``,
    each with ``role``, ``text`` and ``turn``.
    """

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape})
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out, chars = [], 0
        for conv, own in groupby(rows, key=lambda row: row[0]):
            messages = ({"turn": turn, "role": role, "text": text} for _, turn, role, text in own)
            for part, (text, spans) in enumerate(_parts(render(messages=messages), part_chars)):
                out.append((conv, part, text, spans))
                chars += len(text)
                if chars >= BATCH_CHARS or len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=["conv_id", "part", "text", "loss"])
                    out, chars = [], 0
        yield pd.DataFrame(out, columns=["conv_id", "part", "text", "loss"])

    ordered = (
        turns.selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
        .where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    kind = dict(turns.dtypes)["conv_id"]
    return ordered.mapInPandas(rendered, f"conv_id {kind}, part int, text string, loss array<struct<start:int,end:int>>")
