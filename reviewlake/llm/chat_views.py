"""Chat formatting with rotating perspectives.

A conversation becomes one training text for each of its speakers: that speaker's
turns are the assistant's, everyone else is a named user, and a mask marks the
characters to learn, which are the assistant's words and the end mark after them.
Marks that stand in a text or a name are escaped, so that no one can forge a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reviewlake.shipping import ship_by_value

START, END = "<|im_start|>", "<|im_end|>"
# Characters of finished texts that a task holds before it passes them on.
HELD_CHARS = 1 << 24
_MARK = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_LEARN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _escaped(text: str) -> str:
    """`text` with one backslash more in every turn mark, so that removing one gives the text back."""
    return _MARK.sub(r"<\\\1", text)


def _header_name(role: str) -> str:
    """`role` on one line and without turn marks."""
    return _escaped(role.replace("\\", "\\\\").replace("\n", "\\n").replace("\r", "\\r"))


def _view(roles: list[str], texts: list[str], speaker: str, context: str) -> tuple[str, list[dict]]:
    """The dialogue as `speaker` sees it, and the spans to learn."""
    pieces, learn, at = [], [], 0
    for role, text in zip(roles, texts):
        head = START + ("assistant" if role == speaker else "system" if role == context else f"user name={_header_name(role)}") + "\n"
        pieces += head, text, END + "\n"
        begin = at + len(head)
        at = begin + len(text) + len(END) + 1
        if role == speaker:
            learn.append({"start": begin, "end": at - 1})
    return "".join(pieces), learn


def rotated_chats(turns: DataFrame, context: str = "system") -> DataFrame:
    """(conv_id, speaker, n_turns, text, learn) from turns (conv_id, turn, role, text).

    Each text holds the whole conversation, however long, so that every reply is
    learned with all that came before it. `learn` lists the spans (start, end) of
    characters to learn, counted from 0. A turn mark inside a text gets a backslash
    after its first character; names also have backslashes doubled and line breaks
    written as letters. Turns of role `context` speak to everyone and are nobody's
    perspective. Turns follow their number; a null number comes first, and equal
    numbers follow role and text. A null role is a speaker called "unknown", a null
    text is empty, and a repeated row is a repeated turn. Rows without a conv_id
    belong to no conversation. A conversation with context only has no speaker and
    gives no text.
    """
    said = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    dialogues = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.col("said.role").alias("roles"), F.col("said.text").alias("texts"))
    names = ["conv_id", "speaker", "n_turns", "text", "learn"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [batch.column(0).type, pa.string(), pa.int32(), pa.string(), _LEARN]
            rows, held = [], 0
            for at in range(len(batch)):
                conv_id, roles, texts = (column[at].as_py() for column in batch.columns)
                texts = [_escaped(text) for text in texts]
                for speaker in sorted(set(roles) - {context}):
                    text, learn = _view(roles, texts, speaker, context)
                    rows.append((conv_id, speaker, len(roles), text, learn))
                    held += len(text)
                    if held >= HELD_CHARS:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    kinds = StructType([dialogues.schema["conv_id"]]).add("speaker", "string").add("n_turns", "integer").add("text", "string")
    return dialogues.mapInArrow(run, kinds.add("learn", ArrayType(StructType().add("start", "long").add("end", "long"))))


ship_by_value(__name__)
