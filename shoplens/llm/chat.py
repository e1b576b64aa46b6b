"""Formatting conversations for training, with a loss mask found from the outside.

A chat template is a black box that turns a list of turns into one text.  To learn where
each turn stands, growing prefixes of the conversation are rendered: what the next prefix
adds is the span of the next turn.  Rendering a turn once more with a marker in place of
its text shows where the text itself begins.  A template whose longer output does not
begin with its shorter one rewrites history; such conversations are flagged and get no
mask, because a model would be trained on a text that it never sees in use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn: its role and its text.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common templates begin with one of these.
_OPENERS = "<["
_MARKER = "\x00text\x00"


def escape(text: str) -> str:
    """``text`` with a backslash after each opener, so that it holds no control string."""
    for c in _OPENERS:
        text = text.replace(c, c + "\\")
    return text


def unescape(text: Column) -> Column:
    """The text before :func:`escape`."""
    for c in _OPENERS:
        text = F.replace(text, F.lit(c + "\\"), F.lit(c))
    return text


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: each turn between its own marks, role first."""
    return "".join(f"{START}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


def text_spans(turns: Sequence[Turn], template: Template) -> list[tuple[int, int]] | None:
    """Start and end of each turn's text in ``template(turns)``; None if the template
    rewrites history or hides a text."""
    spans, before = [], template(turns[:0])
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        probe = template([*turns[:i], (role, _MARKER)])
        start = probe.find(_MARKER, len(before))
        if start < 0 or not now.startswith(before) or now[:start] != probe[:start]:
            return None
        spans.append((start, len(now) - (len(probe) - start - len(_MARKER))))
        before = now
    return spans


def format_conversations(turns: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, the ``loss`` spans (``start``, ``end`` in
    characters) of the texts that ``learn_from`` speaks, and ``rewrites_history``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by ``turn``, null last; those
    with the same number by role and text.  Repeated rows are repeated turns.  Null roles
    and texts are empty.  A conversation is one training example and is formatted whole.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for b in batches:
            texts, masks, rewrites = [], [], []
            for row in b.column("turns"):
                said = [(t["role"], t["text"]) for t in row.as_py()]
                spans = text_spans(said, template)
                texts.append(template(said))
                rewrites.append(spans is None)
                masks.append([{"start": s, "end": e} for (s, e), (role, _) in zip(spans or [], said) if role == learn_from])
            yield pa.RecordBatch.from_arrays(
                [b.column("conv_id"), pa.array(texts, pa.string()), pa.array(masks, kind), pa.array(rewrites, pa.bool_())],
                ["conv_id", "formatted", "loss", "rewrites_history"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, formatted string, loss array<struct<start: int, end: int>>, rewrites_history boolean"
    return grouped.mapInArrow(of_batches, columns)


def turns_in(formatted: Column) -> Column:
    """Role and text of every turn, read back from the output of the default template."""
    parts = F.filter(F.split(formatted, r"\Q" + START + r"\E"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What training would see of each conversation, read back from the formatted text:
    the number and digest of its turns, and the size and digest of the text under the
    loss mask.  Comparing it with the source shows whether formatting lost anything."""
    learned = F.array_join(
        F.transform("loss", lambda s: F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])), ""
    )
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", turns_in(F.col("formatted")).alias("turns"), unescape(learned).alias("learned"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
