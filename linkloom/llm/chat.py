"""Format conversations for training, with a loss flag on every piece of text.

A declarative ``Template`` says how a turn of each role begins and ends,
which roles the model learns to write, and which role may follow which.  A
finite-state machine over the roles checks the order of turns.  Every turn
becomes segments ``(text, loss)`` whose concatenation is the formatted
conversation; only the text of learned roles carries the loss flag.

A text may contain the template's own control strings.  They are escaped by
doubling the escape character and putting one after the first character of
each control string, which ``unescape`` undoes, so the turns can be read back
from the formatted text (``parse``).

Turns are dealt out by conversation and streamed through the tasks in order:
a task holds one turn at a time, however long the conversation.  Turns are
ordered by ``turn`` (nulls first), then role and text.  A null text is empty,
a null role is a role named ``unknown``, and rows with a null ``conv_id`` form
one conversation.  Conversations with turns out of order are formatted all the
same and marked: ``valid`` is false from the first turn that breaks the order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Template:
    """``follows`` maps a role (empty for the beginning) to the roles allowed next."""

    begin: str = START + "{role}\n"
    end: str = END + "\n"
    control: tuple[str, ...] = (START, END)
    escape: str = "\\"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def escaped(self, text: str) -> str:
        """``text`` without any control string in it."""
        text = text.replace(self.escape, self.escape * 2)
        for mark in self.control:
            text = text.replace(mark, mark[0] + self.escape + mark[1:])
        return text

    def unescape(self, text: str) -> str:
        """Undo ``escaped``: a doubled escape character stands for itself, a single one for nothing."""
        one = re.escape(self.escape)
        return re.sub(f"{one}({one}?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as ``(text, loss)`` pieces."""
        learned = role in self.learned
        return [(self.begin.format(role=self.escaped(role)), False), (self.escaped(text), learned), (self.end, False)]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The ``(role, text)`` turns of a formatted conversation."""
        head, tail = (re.escape(x) for x in self.begin.split("{role}"))
        turns = re.findall(f"{head}(.*?){tail}(.*?){re.escape(self.end)}", formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_turns(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per turn, in order within each partition and with each conversation in one partition.

    Returns ``conv_id``, ``position`` (from 0), ``valid`` and ``segments``,
    an array of ``(text, loss)``.
    """
    template = template or Template()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, position, state, valid = None, -1, "", True
        for frame in frames:
            rows = []
            for conv_id, known, role, text in zip(frame["conv_id"], frame["known"], frame["role"], frame["text"], strict=True):
                if position < 0 or conversation != (known, conv_id if known else None):
                    conversation, position, state, valid = (known, conv_id if known else None), -1, "", True
                position += 1
                valid = valid and role in template.follows.get(state, ())
                state = role
                rows.append((position, valid, [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]))
            out = pd.DataFrame(rows, columns=["position", "valid", "segments"])
            out.insert(0, "conv_id", frame["conv_id"].where(frame["known"].astype(bool), None).to_numpy())
            yield out

    turns = conversations.select(
        F.coalesce("conv_id", F.lit(0)).alias("conv_id"),
        F.col("conv_id").isNotNull().alias("known"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        turns.repartition("conv_id", "known")
        .sortWithinPartitions("conv_id", "known", "turn", "role", "text")
        .mapInPandas(run, "conv_id long, position long, valid boolean, segments array<struct<text: string, loss: boolean>>")
    )


def conversation_digests(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    ``formatted`` comes from ``format_turns``.  Returns ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role, newline, text, newline of every
    turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss flag),
    ``formatted_chars`` and ``valid``.
    """
    template = template or Template()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None

        def summary() -> tuple:
            conv_id, n, turns, chars, loss, length, valid = current
            return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length, valid

        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        for frame in frames:
            done = []
            for conv_id, position, valid, segments in frame.itertuples(index=False):
                if position == 0:
                    if current:
                        done.append(summary())
                    conv_id = None if pd.isna(conv_id) else int(conv_id)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                for role, text in template.parse(whole):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for segment in segments:
                    if segment["loss"]:
                        text = template.unescape(segment["text"])
                        current[3] += len(text)
                        current[4].update(text.encode())
                current[5] += len(whole)
                current[6] = bool(valid)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current:
            yield pd.DataFrame([summary()], columns=columns).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean",
    )
