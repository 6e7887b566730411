"""Chat conversations as training windows of bounded length.

Each turn is written between markers. Marker strings inside a text are escaped, so the
turns can be read back exactly. Prefix sums of turn tokens choose the windows: each takes
as many whole turns as the budget allows after the system turn, which every window opens
with, and after some of the latest history. Both are repeated text and carry no loss, so
each assistant text is a target exactly once.

A conversation is read as a sorted stream. A task holds one window's worth of turns and
never the conversation, however long it is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tokens import word_tokenizer

BUDGET = 4096
HISTORY = 512
OPEN, CLOSE = "<turn ", "</turn>\n"
# Windows handed over at once.
_ROWS = 256
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE = re.compile(r"(?:[^\\>]|\\.)*", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """Break up every marker in a text with a backslash; ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("<turn", "<\\turn").replace("</turn", "<\\/turn")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its escaped text starts and how long it is."""
    head = OPEN + escape(role).replace(">", "\\>") + ">"
    body = escape(text)
    return head + body + CLOSE, len(head), len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    turns = []
    for part in formatted.split(CLOSE)[:-1]:
        role = _ROLE.match(part, len(OPEN))[0]
        turns.append((unescape(role), unescape(part[len(OPEN) + len(role) + 1:])))
    return turns


def _window(system: Turn | None, history: list[Turn], new: list[Turn], target: str) -> tuple[str, int, list[dict]]:
    """(text, repeated characters at its start, loss spans as start and length)."""
    text, loss = [], []
    length = repeated = 0
    for turns, fresh in (([system] if system else [], False), (history, False), (new, True)):
        for turn in turns:
            written, start, size = write_turn(turn.role, turn.text)
            if fresh and turn.role == target:
                loss.append({"start": length + start, "length": size})
            text.append(written)
            length += len(written)
            repeated += 0 if fresh else len(written)
    return "".join(text), repeated, loss


def choose_end(tokens: list[int], begin: int, budget: int) -> int:
    """The end of the longest run of turns from ``begin`` within the budget; one turn at least."""
    sums = np.concatenate([[0], np.cumsum(tokens)])
    return max(begin + 1, int(np.searchsorted(sums, sums[begin] + budget, side="right")) - 1)


def _latest(turns: list[Turn], room: int) -> list[Turn]:
    """The latest whole turns that fit the room."""
    kept: list[Turn] = []
    for turn in reversed(turns):
        room -= turn.tokens
        if room < 0:
            break
        kept.insert(0, turn)
    return kept


def windows_of(turns: Iterator[Turn], budget: int, history: int, target: str = "assistant") -> Iterator[tuple]:
    """(text, repeated_chars, loss, n_turns, over_budget) of each window of a conversation."""
    system, past, waiting = None, [], []

    def cut(end: int) -> tuple:
        new = waiting[:end]
        text, repeated, loss = _window(system, past, new, target)
        total = sum(t.tokens for t in [*([system] if system else []), *past, *new])
        return text, repeated, loss, len(new), total > budget

    first = True
    for turn in turns:
        waiting.append(turn)
        room = budget - (system.tokens if system else 0) - sum(t.tokens for t in past)
        while sum(t.tokens for t in waiting) > room and len(waiting) > 1:
            end = choose_end([t.tokens for t in waiting], 0, room)
            yield cut(end)
            if first and waiting[0].role == "system":
                system = waiting[0]
            first = False
            seen = waiting[:end]
            waiting = waiting[end:]
            spare = budget - (system.tokens if system else 0) - waiting[0].tokens
            past = _latest([t for t in seen if t is not system], min(history, max(0, spare)))
            room = budget - (system.tokens if system else 0) - sum(t.tokens for t in past)
    if waiting:
        yield cut(len(waiting))


_SCHEMA = ("conv_id long, window int, text string, repeated_chars long, "
           "loss array<struct<start:long,length:long>>, n_turns long, over_budget boolean")


def _count_tokens(path: str):
    @F.pandas_udf("int")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tokenizer = word_tokenizer(path)
        for roles, texts in batches:
            # A turn counts as it is written, with its markers and escapes.
            yield pd.Series([len(tokenizer.encode(write_turn(r, t)[0])) for r, t in zip(roles, texts, strict=True)], dtype="int32")

    return run


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Turn]]:
    for batch in batches:
        for conv_id, role, text, tokens in batch[["conv_id", "role", "text", "tokens"]].itertuples(index=False):
            yield conv_id, Turn(role, text, tokens)


def format_chats(turns: DataFrame, tokenizer: str | None = None, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window number, text, repeated_chars, loss spans, n_turns, over_budget.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``; ties and
    repeated rows follow by role and text and all count. Null roles and texts are empty,
    null turn numbers come first, and rows without a conversation id are left out. A window
    exceeds the budget only where one turn, with the system turn, does so alone; such rows
    are marked. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = (turns.filter("conv_id is not null")
            .select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tokens", _count_tokens(path)("role", "text")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = _conversations(batches)
        ahead, rows = next(stream, None), []
        while ahead is not None:
            conv_id = ahead[0]

            def own() -> Iterator[Turn]:
                nonlocal ahead
                while ahead is not None and ahead[0] == conv_id:
                    yield ahead[1]
                    ahead = next(stream, None)

            for number, row in enumerate(windows_of(own(), budget, history)):
                rows.append((conv_id, number, *row))
                if len(rows) == _ROWS:
                    yield pd.DataFrame(rows, columns=_COLUMNS)
                    rows = []
        yield pd.DataFrame(rows, columns=_COLUMNS)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, _SCHEMA))


_COLUMNS = ["conv_id", "window", "text", "repeated_chars", "loss", "n_turns", "over_budget"]


def read_back(windows: DataFrame) -> DataFrame:
    """One row per conversation, rebuilt from its formatted windows alone.

    Holds the number of turns, a digest of all turns, the length and a digest of the text
    under the loss mask, and the characters of all windows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.conv_id != conv_id:
                    if state:
                        done.append(_digest(conv_id, state))
                    conv_id, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row.text[row.repeated_chars:]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in row.loss:
                    text = unescape(row.text[span["start"]:span["start"] + span["length"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row.text)
            yield pd.DataFrame(done, columns=_DIGESTS)
        if state:
            yield pd.DataFrame([_digest(conv_id, state)], columns=_DIGESTS)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


_DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _digest(conv_id: int, state: list) -> tuple:
    n, turns, chars, loss, formatted = state
    return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), formatted
