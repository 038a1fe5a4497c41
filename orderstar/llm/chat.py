"""Chat formatting: a finite-state machine over roles and a declarative template.

Every turn is written between its markers.  Only assistant texts carry loss.
Control strings that occur inside a text are escaped, so the markers in the
output are always real and the conversation can be read back exactly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.config import ship_by_value

CHAT_TEMPLATE = {
    "turn": "<|im_start|>{role}\n{text}<|im_end|>\n",
    "loss": ["assistant"],
    # strings that some tokenizer reads as control tokens; none may stay plain inside a text
    "control": ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                "<<SYS>>", "<</SYS>>"],
    # which roles may follow which; "" is the start
    "next": {"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]},
    "last": ["assistant"],
}

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("loss", pa.bool_())]))


class Markup:
    """Writes and reads single turns by a template.

    Inside texts, every control string gets a backslash after its first
    character; one that already holds backslashes there gets one more, so
    reading can always undo it.
    """

    def __init__(self, template: dict):
        self.before, rest = template["turn"].split("{role}")
        self.between, self.after = rest.split("{text}")
        self.loss = set(template["loss"])
        control = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in template["control"])
        self._control = re.compile(control)
        self._turn = re.compile("(.*?)".join(map(re.escape, (self.before, self.between, self.after))), re.DOTALL)

    def hide(self, text: str) -> str:
        return self._control.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def show(self, text: str) -> str:
        return self._control.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)

    def segments(self, role: str, text: str) -> list[dict]:
        """The turn in pieces; only the text of a role that is learned carries loss."""
        name = self.hide(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [{"text": self.before + name + self.between, "loss": False},
                {"text": self.hide(text), "loss": role in self.loss}, {"text": self.after, "loss": False}]

    def read(self, formatted: str, segments: list[dict] | None) -> list[dict]:
        """The turns of a text; a turn is learned if its segment says so, or by its role if there are no segments."""
        ends = list(accumulate(s["length"] for s in segments or []))
        learned = {(end - s["length"], end) for s, end in zip(segments or [], ends) if s["loss"]}
        turns = []
        for turn in self._turn.finditer(formatted):
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.show(turn[1]))
            loss = role in self.loss if segments is None else turn.span(2) in learned
            turns.append({"role": role, "text": self.show(turn[2]), "loss": loss})
        return turns


def turn_order_problem(roles: list[str], template: dict) -> str | None:
    """Run the roles through the template's state machine; the first step it forbids, or null."""
    state = ""
    for number, role in enumerate(roles):
        if role not in template["next"].get(state, []):
            return f"turn {number}: {role or 'no role'} after {state or 'the start'}"
        state = role
    return None if state in template["last"] else f"ends with {state}"


def format_conversations(turns: DataFrame, template: dict = CHAT_TEMPLATE) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) to one formatted row for each conversation.

    Returns ``conv_id``, the whole ``formatted`` text, its ``segments`` with
    their loss flags, and ``problem``: what breaks the turn order, or null.
    Conversations with a problem are formatted all the same, for the caller to
    keep or drop.  Null roles and texts count as empty.  Turns of equal number
    are ordered by role and text; repeated rows are repeated turns.  Turns
    without a conversation id form one conversation.  A conversation becomes
    one training text, so it is put together in one place.
    """
    markup = Markup(template)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            segments = [[s for t in ts for s in markup.segments(t["role"], t["text"])] for ts in turns]
            problems = [turn_order_problem([t["role"] for t in ts], template) for ts in turns]
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"),
                "formatted": pa.array(["".join(s["text"] for s in ss) for ss in segments], pa.string()),
                "segments": pa.array(segments, _SEGMENTS), "problem": pa.array(problems, pa.string())})

    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return (turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(F.struct("turn", *text))).alias("turns"))
            .mapInArrow(write, "conv_id bigint, formatted string, "
                               "segments array<struct<text: string, loss: boolean>>, problem string"))


def read_conversations(formatted: DataFrame, template: dict = CHAT_TEMPLATE) -> DataFrame:
    """``conv_id, formatted`` with the ``turns`` read back from the text, in order, with loss flags.

    The flags are those of the ``segments`` beside the text; without segments they follow from the roles.
    """
    markup = Markup(template)
    segments = F.transform("segments", lambda s: F.struct(F.length(s["text"]).alias("length"), s["loss"].alias("loss")))
    if "segments" not in formatted.columns:
        segments = F.lit(None).cast("array<struct<length: int, loss: boolean>>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [markup.read(text or "", s) for text, s in zip(batch.column("formatted").to_pylist(), batch.column("segments").to_pylist())]
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "formatted": batch.column("formatted"),
                                   "turns": pa.array(turns, _TURNS)})

    return (formatted.select("conv_id", "formatted", segments.alias("segments"))
            .mapInArrow(read, "conv_id bigint, formatted string, "
                              "turns array<struct<role: string, text: string, loss: boolean>>"))


def conversation_digests(turns: DataFrame, template: dict = CHAT_TEMPLATE) -> DataFrame:
    """Format conversations, read them back, and sum up what a trainer would see of each.

    Digests of all turns and of the text under the loss mask let a later run
    prove that nothing was lost or learned twice.
    """
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


ship_by_value(sys.modules[__name__])
