"""Conversations as single training texts that can be read back exactly.

A turn is its text between two control strings that tell its role. Nothing else
in a formatted conversation may read as a control string, or the model would
learn false turns. So every formatted turn is parsed again, and a text that the
parser does not give back as it was has its control strings escaped: a backslash
goes behind the opening bracket, one more if there are some already. This is
repeated until the parser recovers the source.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings before and after a turn's text, by role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: For any other role: before its name, between name and text, and after the text.
OTHER = ("[ROLE]", "[TEXT]", "[/TEXT]")

_CONTROL = re.compile(r"<</?SYS>>|</?s>|\[/?(?:INST|TEXT|ROLE)\]")
_ESCAPABLE = re.compile(r"(<</?|</?|\[/?)(\\*)(?=SYS>>|s>|(?:INST|TEXT|ROLE)\])")
_ESCAPED = re.compile(r"(<</?|</?|\[/?)\\(\\*)(?=SYS>>|s>|(?:INST|TEXT|ROLE)\])")

Turn = tuple[str, str]


def escaped(text: str) -> str:
    return _ESCAPABLE.sub(r"\1\2\\", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class NotAConversationError(ValueError):
    """A text does not follow the grammar of formatted conversations."""


def parse(formatted: str) -> list[Turn]:
    """Role and text of every turn of a formatted conversation."""
    turns, at, opened = [], 0, []
    roles = {marks: role for role, marks in MARKS.items()}
    for control in _CONTROL.finditer(formatted):
        between, mark = formatted[at : control.start()], control[0]
        at = control.end()
        if not opened and not between:
            opened = [mark]
        elif len(opened) == 1 and (opened[0], mark) in roles:
            turns.append((roles[opened[0], mark], unescaped(between)))
            opened = []
        elif opened == [OTHER[0]] and mark == OTHER[1]:
            opened = [*OTHER[:2], unescaped(between)]
        elif len(opened) == 3 and mark == OTHER[2]:
            turns.append((opened[2], unescaped(between)))
            opened = []
        else:
            raise NotAConversationError(f"unexpected {mark} at {control.start()}")
    if opened or at < len(formatted):
        raise NotAConversationError("text after the last turn")
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    name, written = role, text
    while True:
        before, after = MARKS.get(role) or (OTHER[0] + name + OTHER[1], OTHER[2])
        formatted = before + written + after
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(before), len(before) + len(written)
        except NotAConversationError:
            pass
        if written != text or name != role:
            raise NotAConversationError(f"a turn of {role!r} can't be written so that it reads back")
        name, written = escaped(role), escaped(text)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """A formatted conversation, and the spans of the assistant's texts, on which a model is trained."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        formatted, start, end = format_turn(role, text)
        if role == "assistant":
            spans.append((at + start, at + end))
        parts.append(formatted)
        at += len(formatted)
    return "".join(parts), spans


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow each other by ``turn``, then role and text; repeated rows stay
    repeated, null roles and texts count as empty. Returns ``conv_id``,
    ``formatted`` and ``loss_spans``, the start and end of each assistant text in
    ``formatted`` in code points. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [format_turns(list(zip(r, t, strict=True))) for r, t in zip(roles, texts, strict=True)]
        return pd.DataFrame(rows, columns=["formatted", "loss_spans"])

    written = F.pandas_udf(write, "formatted string, loss_spans array<struct<start: long, end: long>>")
    return talks.select("conv_id", written("turns.role", "turns.text").alias("row")).select("conv_id", "row.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reads back from the rows of :func:`formatted_conversations`, as counts and sha256 digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text and
    newline of every turn), ``loss_chars`` and ``loss_sha256`` (the unescaped
    text of all loss spans) and ``formatted_chars``.
    """

    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            turns = parse(text)
            learned = "".join(unescaped(text[span["start"] : span["end"]]) for span in own)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), _sha256(whole), len(learned), _sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    digests = F.pandas_udf(
        read, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return formatted.select("conv_id", digests("formatted", "loss_spans").alias("row")).select("conv_id", "row.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
