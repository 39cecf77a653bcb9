"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its reply is trained on. Turns after the last reply make one
more example without a target, so the examples hold the whole conversation.

A turn is written as ``<|role|>``, a new line, the text, ``</s>`` and a new
line. Where a text itself holds one of the control strings, a backslash goes
after its first character (one more if some are there already), so no text can
end a turn or begin one, and taking one away restores the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Strings with a meaning to the template or to common chat tokenizers.
CONTROL = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
END = "</s>\n"

_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(\\*)(?={re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(\\*)(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """The text with every control string broken by a backslash."""
    return _PLAIN.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins in it."""
    head = f"<|{escape(role)}|>\n"
    return head + escape(text) + END, len(head)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a formatted string."""
    at = 0
    while at < len(formatted):
        head = formatted.index("|>\n", at + 2)
        end = formatted.index(END, head)
        yield unescape(formatted[at + 2:head]), unescape(formatted[head + 3:end])
        at = end + len(END)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of all conversations: ``turns`` has conv_id, turn, role and text.

    Returns conv_id, example (0, 1, ... in a conversation), text, loss_start and
    loss_end: the code points of the text to train on, which are the reply
    without its end mark (equal where the example has no target). A NULL role or
    text counts as empty; turns of one number are ordered by role and text, and
    repeated rows stay. A conversation's examples come one after another, in
    order. A task keeps one example in memory, however long a conversation is.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, context, example, pending, rows, size = None, "", 0, False, [], 0
        begun = False
        for pdf in batches:
            for conv_id, role, text in zip(pdf["conv_id"], pdf["role"], pdf["text"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if not begun or conv_id != conv:
                    if pending:
                        rows.append((conv, example, context, len(context), len(context)))
                    begun, conv, context, example, pending = True, conv_id, "", 0, False
                turn, start = format_turn(role, text)
                start += len(context)
                context += turn
                pending = role != "assistant"
                if not pending:
                    rows.append((conv, example, context, start, len(context) - len(END)))
                    example += 1
                    size += len(context)
                    if size > 4_000_000:
                        yield frame(rows)
                        rows, size = [], 0
        if pending:
            rows.append((conv, example, context, len(context), len(context)))
        yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["conv_id", "example", "text", "loss_start", "loss_end"]).astype({"conv_id": "Int64"})

    full = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = full.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(
        expand, "conv_id long, example int, text string, loss_start long, loss_end long")


def summarise(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``examples`` are those of :func:`format_conversations`, in their order. Returns
    conv_id, n_turns, turns_sha256 (of role, new line, text, new line for each
    turn), loss_chars and loss_sha256 (of the texts to train on, one after
    another), formatted_chars (of the whole conversation) and examples.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "examples"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_row = None
        for pdf in batches:
            rows = []
            for conv_id, example, text, start, end in pdf.itertuples(index=False):
                if example == 0:
                    if open_row:
                        rows.append(closed(open_row))
                    open_row = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), "", 0]
                if not text.startswith(open_row[5]):
                    raise ValueError(f"an example of conversation {conv_id} doesn't go on from the one before")
                for role, said in parse_turns(text[len(open_row[5]):]):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{said}\n".encode())
                target = unescape(text[start:end])
                open_row[3] += len(target)
                open_row[4].update(target.encode())
                open_row[5], open_row[6] = text, open_row[6] + 1
            yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
        yield pd.DataFrame([closed(open_row)] if open_row else [], columns=columns).astype({"conv_id": "Int64"})

    def closed(r: list) -> tuple:
        return None if pd.isna(r[0]) else int(r[0]), r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), len(r[5]), r[6]

    return examples.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, examples long")
