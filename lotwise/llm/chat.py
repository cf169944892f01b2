"""Formatting of conversations for chat training, with any template.

A template is a function from messages to one text and is treated as a black
box.  It is rendered for one turn, two turns and so on; comparing each output
with the one before locates the turn's span.  Where an output does not begin
with the previous one, the template has rewritten history, and the turn is
marked.  The text of an assistant turn is located by rendering two probes in
its place: the outputs part exactly where the text begins.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.common import batch_of, slices

Message = tuple[str, str]  # role, text
Template = Callable[[Sequence[Message]], str]

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
_PROBES = ("\ue000", "\ue001")


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text holds a control string."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@lru_cache(maxsize=1 << 14)
def _turn(message: Message) -> str:
    role, text = message
    return f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n"


def marked_turns(messages: Sequence[Message]) -> str:
    """The default template: each turn between control strings."""
    return "".join(map(_turn, messages))


def read_turns(formatted: str) -> list[Message]:
    """The turns of a text made by ``marked_turns``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Rendered:
    text: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)  # of each turn
    loss: list[tuple[int, int]] = field(default_factory=list)  # of assistant texts
    rewritten: list[int] = field(default_factory=list)  # turns that changed what stood before


def _parting(a: str, b: str, low: int = 0) -> int:
    """The first position from ``low`` on at which two texts differ."""
    if a[low:] == b[low:]:
        return min(len(a), len(b))
    high, step = low, 256
    while a[high:high + step] == b[high:high + step]:
        high, step = high + step, 2 * step
    return high + len(os.path.commonprefix([a[high:high + step], b[high:high + step]]))


def render(messages: Sequence[Message], template: Template = marked_turns, learned: str = "assistant") -> Rendered:
    """Render a conversation and locate its turns and the texts to learn from."""
    out, before = Rendered(), ""
    for n, (role, _) in enumerate(messages, 1):
        now = template(messages[:n])
        start = len(before)
        if not now.startswith(before):
            start = _parting(before, now)
            out.rewritten.append(n - 1)
        out.spans.append((start, len(now)))
        if role == learned:
            a, b = (template([*messages[:n - 1], (role, probe)]) for probe in _PROBES)
            at = _parting(a, b, start if now.startswith(before) else 0)
            out.loss.append((at, at + len(now) - len(a) + 1))
        before = now
    out.text = before
    return out


_FORMATTED = ("conv_id long, formatted string, turn_starts array<long>, turn_ends array<long>, "
              "loss_starts array<long>, loss_ends array<long>, rewritten array<long>")


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One training text per conversation (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text, so that repeated turn numbers
    have a fixed order; every row is a turn.  Null texts and roles are empty.
    Spans count code points of ``formatted``.  ``rewritten`` lists turns at which the
    template changed earlier output: spans before these may not hold.
    Conversations with a null conv_id form one conversation; other columns are
    ignored.  One conversation is rendered by one task, in time that grows with the
    square of its turns.
    """

    def run(batches):
        for rows in slices(batches):
            out = []
            for conv_id, turns in zip(rows["conv_id"], rows["turns"]):
                r = render([(t["role"] or "", t["text"] or "") for t in turns], template)
                out.append((conv_id, r.text, [s for s, _ in r.spans], [e for _, e in r.spans],
                            [s for s, _ in r.loss], [e for _, e in r.loss], r.rewritten))
            yield batch_of(out, _FORMATTED)

    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(run, _FORMATTED)


_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from texts made with the default template: the number
    of turns, a digest of roles and texts, and one of the texts under the loss mask."""

    def run(batches):
        for rows in slices(batches):
            out = []
            for conv_id, text, starts, ends in zip(*(rows[c] for c in ("conv_id", "formatted", "loss_starts", "loss_ends"))):
                turns = read_turns(text)
                told = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                loss = "".join(unescape(text[s:e]) for s, e in zip(starts, ends))
                out.append((conv_id, len(turns), told.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield batch_of(out, _DIGEST)

    return formatted.mapInArrow(run, _DIGEST)
