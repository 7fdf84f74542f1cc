"""Reply trees turned into training conversations.

Messages name the message they answer, so a discussion is a tree and each way from
its root to a leaf is one conversation.  The ways are found by joining the messages
with themselves: every round doubles the distance that a message sees upwards, so a
tree of depth d takes about log2(d) joins.  Branches are ranked by the mean score of
their messages, and the chosen ones are formatted.

Turns are marked by control strings.  Where a text contains one, a backslash is put
behind its first character (and one more where there are some already), so no text can
end its turn, and reading the format back gives exactly what was written.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import materialize

_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<s>(.*?)</s>|\[INST\](.*?)\[/INST\]|<<SYS>>(.*?)\n(.*?)<</SYS>>", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Text of a conversation, and the spans in it that a model is trained to write.

    Those are the assistant's texts, in code points with the end exclusive.  User and
    assistant have markers of their own; any other role is named behind a system marker.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        body = escape(text)
        if role == "assistant":
            head, tail = "<s>", "</s>"
            spans.append((at + len(head), at + len(head) + len(body)))
        elif role == "user":
            head, tail = "[INST]", "[/INST]"
        else:
            name = role.replace("\\", "\\\\").replace("\n", "\\n")
            head, tail = f"<<SYS>>{escape(name)}\n", "<</SYS>>"
        parts += [head, body, tail]
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` was given."""
    turns = []
    for m in _TURN.finditer(formatted):
        assistant, user, role, other = m.groups()
        if assistant is not None:
            turns.append(("assistant", unescape(assistant)))
        elif user is not None:
            turns.append(("user", unescape(user)))
        else:
            name = re.sub(r"\\(.)", lambda e: "\n" if e[1] == "n" else e[1], unescape(role))
            turns.append((name, unescape(other)))
    return turns


def chosen_paths(messages: DataFrame, branches: int | None) -> DataFrame:
    """``(leaf, id, distance)``: all messages on the best ways from a root to a leaf.

    ``messages`` has ``id``, ``parent`` and ``score``.  A message whose parent is null or
    missing is a root.  Of each root's leaves the ``branches`` ones with the highest mean
    score along their way are taken (ties: smallest id first), or all of them if None.  A null
    score counts as 0.  Messages in a ring of replies have no root and are left out.
    """
    nodes = messages.select("id", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    there = nodes.select(F.col("id").alias("up"), F.lit(1).alias("found"))
    nodes = nodes.join(there, "up", "left").withColumn("up", F.when(F.col("found") == 1, F.col("up"))).drop("found")
    level = materialize(nodes.select("id", "up", "total", F.lit(1).cast("long").alias("steps"), F.col("id").alias("root")), "messages")
    levels = [level]
    most = level.count().bit_length() + 1  # a longer way would have to repeat a message
    while len(levels) <= most and not level.filter("up is not null").isEmpty():
        further = level.select(F.col("id").alias("up"), *[F.col(c).alias(f"next_{c}") for c in ("up", "total", "steps", "root")])
        both = level.join(further, "up", "left")
        added = lambda c: F.col(c) + F.coalesce(f"next_{c}", F.lit(0))
        level = materialize(
            both.select("id", F.col("next_up").alias("up"), added("total").alias("total"), added("steps").alias("steps"), F.coalesce("next_root", "root").alias("root")),
            "messages",
        )
        levels.append(level)
    answered = levels[0].filter("up is not null").select(F.col("up").alias("id")).distinct()
    leaves = level.filter("up is null").join(answered, "id", "left_anti")
    if branches is not None:
        best = Window.partitionBy("root").orderBy((F.col("total") / F.col("steps")).desc(), "id")
        leaves = leaves.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= branches)
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("distance"))
    for k in range(len(levels) - 2, -1, -1):  # distances are sums of different powers of two
        up = levels[k].filter("up is not null").select("id", "up")
        here, above = F.struct("id", "distance"), F.struct(F.col("up").alias("id"), (F.col("distance") + 2**k).alias("distance"))
        paths = paths.join(up, "id", "left").select("leaf", F.explode(F.array(here, above)).alias("n")).select("leaf", "n.*").filter("id is not null")
    return paths


def format_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row per chosen branch: ``leaf``, ``formatted`` and ``loss_spans`` (see :func:`format_turns`).

    ``messages`` has unique ``id``, ``parent``, ``score``, ``role`` and ``text``; null roles and
    texts count as empty.  Other columns are not read.
    """

    @F.pandas_udf("formatted string, loss_spans array<struct<start:long,end:long>>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [format_turns(list(zip(r, t))) for r, t in zip(roles, texts)]
        return pd.DataFrame([(f, [{"start": a, "end": b} for a, b in s]) for f, s in rows], columns=["formatted", "loss_spans"])

    content = messages.select("id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct((-F.col("distance")).alias("at"), "role", "text")
    turns = chosen_paths(messages, branches).join(content, "id").groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return turns.select("leaf", formatted("t.role", "t.text").alias("f")).select("leaf", "f.*")


def as_messages(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Rows of plain conversations as messages that each answer the one before.

    Order is by ``turn`` with nulls last, then by role and text; repeated rows stay separate turns.
    """
    order = Window.partitionBy(conversation).orderBy(F.col(turn).asc_nulls_last(), "role", "text")
    placed = rows.select(F.col(conversation).alias("c"), F.row_number().over(order).alias("n"), "role", "text")
    parent = F.when(F.col("n") > 1, F.struct("c", (F.col("n") - 1).alias("n")))
    return placed.select(F.struct("c", "n").alias("id"), parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss spans.

    Adds ``n_turns``, ``turns_sha256`` (role, line end, text, line end for each turn), ``loss_chars``
    and ``loss_sha256`` (the unescaped texts under the loss spans) and ``formatted_chars``.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, starts, ends):
            turns = parse_turns(text)
            loss = "".join(unescape(text[i:j]) for i, j in zip(a, b))
            sha = lambda t: hashlib.sha256(t.encode("utf-8")).hexdigest()
            rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("leaf", digests("formatted", "loss_spans.start", "loss_spans.end").alias("d")).select("leaf", "d.*")
