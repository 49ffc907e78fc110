"""Format conversations as training text and mark the parts to learn from.

The template is a black box that turns a list of messages into text.  It is
called on ever longer beginnings of a conversation; what each call adds is the
new turn's text.  A template that changes earlier text when a turn is added is
detected that way, and such text gets no loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.batches import sorted_groups
from loomkit.llm.shared_tables import stored

Messages = list[tuple[str, str]]
Template = Callable[[Messages], str]

ASSISTANT = "assistant"
# Turn numbers that are formatted together, in a row of their own, if the template treats each turn alone.
TURNS = 16
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")

# A character that is never assigned; it stands in for a text to find its place.
_MARK = "﷐"
_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROLS))
_TURN = re.compile(r"<s>(?P<role>.*?)\[INST\](?P<text>.*?)\[/INST\]|(?P<answer>.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings with a backslash, and double the backslashes that are there."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(messages: Messages) -> str:
    """``<s>role[INST]text[/INST]`` for each prompt and ``text</s>`` for each answer."""
    return "".join(
        f"{escape(text)}</s>" if role == ASSISTANT else f"<s>{escape(role)}[INST]{escape(text)}[/INST]"
        for role, text in messages
    )


def parse_turns(formatted: str) -> Messages:
    """The messages of a text that ``instruction_template`` made."""
    return [
        (ASSISTANT, unescape(m["answer"])) if m["role"] is None else (unescape(m["role"]), unescape(m["text"]))
        for m in _TURN.finditer(formatted)
    ]


def render(template: Template, before: Messages, turns: Messages) -> tuple[str, list[tuple[int, int]], bool]:
    """Text that ``turns`` add after ``before``, the ranges of its assistant texts, and whether history was rewritten."""
    base = template(before) if before else ""
    text, ranges, rewritten = base, [], False
    messages = list(before)
    for role, content in turns:
        longer = template([*messages, (role, content)])
        rewritten |= not longer.startswith(text)
        if role == ASSISTANT and not rewritten:
            probe = template([*messages, (role, _MARK)])
            at = probe.find(_MARK, len(text))
            if at >= 0:
                ranges.append((at - len(base), len(longer) - (len(probe) - at - 1) - len(base)))
        messages.append((role, content))
        text = longer
    return text[len(base) :], [] if rewritten else ranges, rewritten


_FORMATTED = "conv_id long, part long, text string, loss array<struct<start: int, end: int>>, rewritten boolean"


def _formatted(template: Template):
    loss = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (unnamed, conversation, part), rows in sorted_groups(batches, ["unnamed", "conv_id", "part"]):
            turns = list(zip(rows.column("role").to_pylist(), rows.column("text").to_pylist(), strict=True))
            text, ranges, rewritten = render(template, [], turns)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None if unnamed else conversation], pa.int64()),
                    pa.array([part], pa.int64()),
                    pa.array([text], pa.string()),
                    pa.array([[{"start": s, "end": e} for s, e in ranges]], loss),
                    pa.array([rewritten], pa.bool_()),
                ],
                names=["conv_id", "part", "text", "loss", "rewritten"],
            )

    return run


def format_conversations(
    conversations: DataFrame, template: Template = instruction_template, by_turn: bool = False
) -> DataFrame:
    """Training text of every conversation.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are ordered by number, then role, then text,
    with nulls first, and repeated rows are turns of their own.  A null role or
    text is empty.  Rows whose ``conv_id`` is null make up one conversation, as
    in a grouping.  ``loss`` holds the ranges of ``text``, in characters, to
    learn from: the assistant's texts.  It is empty where the template was found
    to rewrite history.

    A template may depend on all earlier turns, so a conversation is one part,
    rendered in one task.  ``by_turn`` declares that the template treats each
    turn alone, as the built-in one does.  Then a conversation comes in parts of
    up to ``TURNS`` turn numbers, and a very long one is spread over many tasks.
    """
    number = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(2**62)))
    part = number if by_turn or template is instruction_template else F.lit(0)
    rows = conversations.select(
        F.col("conv_id").isNull().alias("unnamed"),
        F.coalesce("conv_id", F.lit(0)).cast("long").alias("conv_id"),
        part.cast("long").alias("part"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        rows.repartition("unnamed", "conv_id", "part")
        .sortWithinPartitions("unnamed", "conv_id", "part", "turn", "role", "text")
        .select("unnamed", "conv_id", "part", "role", "text")
        .mapInArrow(_formatted(template), _FORMATTED)
    )


_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read parts in order and keep only running digests of the present conversation."""

    def fresh(conversation: int | None) -> dict:
        return {
            "conv_id": conversation,
            "n_turns": 0,
            "turns_sha256": hashlib.sha256(),
            "loss_chars": 0,
            "loss_sha256": hashlib.sha256(),
            "formatted_chars": 0,
        }

    def result(done: list[dict]) -> pa.RecordBatch:
        rows = [{k: v.hexdigest() if k.endswith("sha256") else v for k, v in d.items()} for d in done]
        return pa.RecordBatch.from_pylist(rows, schema=_DIGESTS)

    now: dict | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now["conv_id"] != row["conv_id"]:
                done += [now] if now else []
                now = fresh(row["conv_id"])
            turns = parse_turns(row["text"])
            now["n_turns"] += len(turns)
            now["formatted_chars"] += len(row["text"])
            now["turns_sha256"].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            for span in row["loss"]:
                learnt = unescape(row["text"][span["start"] : span["end"]])
                now["loss_chars"] += len(learnt)
                now["loss_sha256"].update(learnt.encode())
        if done:
            yield result(done)
    if now:
        yield result([now])


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, store the result, and return what is read back of each.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the
    loss mask; ``formatted_chars`` is the length of the training text.
    """
    return (
        stored(format_conversations(conversations), "formatted_conversations")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "text", "loss")
        .mapInArrow(
            _digests,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long",
        )
    )
