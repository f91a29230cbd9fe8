"""Training text from conversation event logs.

A log records how each message came about: ``start`` opens it, ``delta`` adds
streamed text, ``edit`` replaces the text, ``regenerate`` discards it so that it
is streamed anew, and ``delete`` removes the message.  Folding the events in
sequence gives the final messages, which are then rendered with a template.

Events are grouped by message, not by conversation, so one endless
conversation is spread over many tasks.  A conversation's training text is the
concatenation of its rendered messages in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a message: the role stands between the first two, the text between the last two.
OPEN, BODY, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"

# Control strings of common chat templates.  Inside a text their first character is followed by a
# backslash; one that already has backslashes there gets one more, so that the change can be undone.
_CONTROL = r"\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|/?INST\]|(?:bos|eos|pad|unk)>"
_PLAIN = rf"([<\[])(\\*)(?={_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*)(?={_CONTROL})"
_MESSAGE = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*)" + re.escape(CLOSE), re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2", text)


def fold(events: DataFrame) -> DataFrame:
    """Final messages of (conv_id, message, seq, kind, role, text) events: conv_id, message, role, text.

    Events of a message apply by ``seq``; one delivered twice (same seq) applies once.  Null texts count as
    empty.  The role is that of the message's last event that has one; without any it is empty.  Events of
    unknown kind, or without a seq, change nothing.  A deleted message is left out."""
    log = (events.where(F.col("seq").isNotNull() & F.col("kind").isin("start", "delta", "edit", "regenerate", "delete"))
           .groupBy("conv_id", "message")
           .agg(F.array_sort(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text")))).alias("log"),
                F.coalesce(F.expr("max_by(role, seq) FILTER (WHERE role IS NOT NULL)"), F.lit("")).alias("role")))
    reset = F.array_max(F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["seq"]))
    live = F.filter("log", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    once = F.filter("live", lambda e, i: (i == 0) | (e["seq"] != F.get("live", i - 1)["seq"]))
    return (log.withColumn("reset", reset).withColumn("live", live).withColumn("live", once)
            .where(~F.exists("live", lambda e: e["kind"] == "delete"))
            .select("conv_id", "message", "role",
                    F.array_join(F.transform(F.filter("live", lambda e: e["kind"] != "regenerate"), lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Messages as training text: conv_id, message, formatted, loss_start, loss_stop.

    The loss range (code points of ``formatted``) covers the text of ``trained_role`` and nothing else; it is
    empty for other roles.  Control strings inside texts and roles are escaped, and a line break in a role
    becomes a space."""
    role = escape(F.translate("role", "\n", " "))
    start = F.length(F.concat(F.lit(OPEN), role, F.lit(BODY)))
    return messages.select(
        "conv_id", "message", F.concat(F.lit(OPEN), role, F.lit(BODY), escape(F.col("text")), F.lit(CLOSE)).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("role") == trained_role, start + F.length(escape(F.col("text")))).otherwise(start).alias("loss_stop"))


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = _MESSAGE.fullmatch(formatted).groups()
    return unescape(role), unescape(text)
