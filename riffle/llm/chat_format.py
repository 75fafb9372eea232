"""Rebuilds conversations from logs of their events and renders them as training text.

An event log holds what a chat service streamed: pieces of a message as they were
written, edits, and regenerated answers. Events are brought together by
conversation, sorted by sequence and folded into the final messages, which a
template then turns into one text with the places that a loss should cover.

Template: `### role`, a line break, the text, `</turn>` and a line break. In texts
and roles, `\\`, `#` and `<` are written after a `\\`, and so is a line break in a
role. No text can then be taken for a mark, and reading back gives it exactly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks

TURN = re.compile(r"### ([^\\\n]*(?:\\.[^\\\n]*)*)\n([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"[\\#<]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold(events: list) -> list[tuple[str, str]]:
    """Final (role, text) messages of a conversation from its events in order.

    `delta` adds to the message with that number, `edit` replaces its text, and
    `regenerate` drops it and every later one, to be written anew. Messages stand
    in the order of their numbers; a message's role is that of its latest event.
    """
    messages: dict[int, list] = {}
    for event in events:
        number, kind, text = event["message"], event["kind"], event["text"] or ""
        if kind == "regenerate":
            messages = {k: m for k, m in messages.items() if k < number}
            continue
        role, parts = messages.get(number, (None, []))
        messages[number] = [event["role"] or "", [text] if kind == "edit" else parts]
        if kind == "delta":
            parts.append(text)
    return [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items())]


def render(messages: list[tuple[str, str]], learn_role: str = "assistant") -> tuple[str, list[dict]]:
    """The formatted text, and the spans (start, end) of the texts to learn from."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head = "### " + escape(role).replace("\n", "\\\n") + "\n"
        body = escape(text)
        if role == learn_role:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, "</turn>\n"]
        at += len(head) + len(body) + 8
    return "".join(out), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages that a formatted text was made from."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of an event log.

    `events` has conv_id, seq, message (whole number), role, kind (`delta`, `edit`
    or `regenerate`) and text. Null texts and roles count as empty. Events with the
    same seq are taken in the order of message, kind and text. Events without a
    conversation or message are left out. A conversation is one row of the result,
    and so is gathered whole.
    """
    event = F.struct("seq", "message", "kind", "text", "role")
    logs = (events.where("conv_id IS NOT NULL AND message IS NOT NULL")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(event)).alias("events")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            written = [render(fold(log), learn_role) for log in batch["events"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [w[0] for w in written],
                                "loss_spans": [w[1] for w in written]})

    kind = logs.schema["conv_id"].dataType.simpleString()
    return logs.mapInPandas(write, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say when read back: turns, and text under the loss."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns = read_back(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((conv_id, len(turns), sha256(said.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")


ship_with_tasks(sys.modules[__name__])
