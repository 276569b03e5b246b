r"""Rebuild conversations from event logs and render them as training texts.

A chat log holds events: a message arrives whole or as streamed deltas, and may be
edited or generated again. Folding the events of each message in order gives its
final text. A conversation is then rendered turn by turn as

    <role>
    text</turn>

In roles and texts a backslash is written ``\b`` and the brackets ``\l`` and ``\g``,
so no text can imitate a marker and everything can be read back. Beside the text
stands the loss mask: the spans of code points that the assistant wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events after which a message starts anew; ``delta`` events add to what is there.
RESTARTS = ("message", "edit", "regenerate")

_END = "</turn>\n"


def escape(text: Column) -> Column:
    for char, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in (("<", "\\l"), (">", "\\g"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def fold_events(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The final messages of every conversation: ``place``, ``message``, ``role`` and ``text``.

    Takes ``message`` (what an event belongs to), ``seq``, ``kind`` (``message``,
    ``delta``, ``edit`` or ``regenerate``; null counts as ``message``), ``role`` and
    ``text``. A message keeps the place of its first event and the last role given.
    Events with equal ``seq`` are ordered by kind and text. Null texts are empty.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"),
                     F.coalesce("text", F.lit("")).alias("text"))
    grouped = events.groupBy(conversation, "message").agg(
        F.min("seq").alias("place"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.sort_array(F.collect_list(event)).alias("events"))
    restart = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"].isin(*RESTARTS), i + 1).otherwise(1)))
    kept = grouped.withColumn("restart", restart)
    return kept.select(conversation, "place", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(
        F.transform(F.slice("events", F.col("restart"), F.size("events")), lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, conversation: str = "conv_id", learned: str = "assistant") -> DataFrame:
    """One training text per conversation: ``formatted`` and the ``loss`` spans (``start``, ``length``).

    Spans count code points from 0. A conversation is one text and must fit in a
    row. Its turns stand in the order of ``place``, then ``message``.
    """
    header = F.concat(F.lit("<"), escape(F.col("role")), F.lit(">\n"))
    turns = messages.select(conversation, "place", "message", "role", header.alias("header"),
                            escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("header", "body", F.lit(_END)))
    before = Window.partitionBy(conversation).orderBy("place", "message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn").cast("long")).over(before), F.lit(0)) + F.char_length("header")
    span = F.when(F.col("role") == learned, F.struct(
        F.col("start").cast("int").alias("start"), F.char_length("body").alias("length")))
    listed = turns.withColumn("start", start).select(
        conversation, F.struct("place", "message", "turn", span.alias("span")).alias("entry"))
    joined = listed.groupBy(conversation).agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return joined.select(
        conversation, F.array_join("entries.turn", "").alias("formatted"),
        F.filter("entries.span", lambda s: s.isNotNull()).alias("loss"))


def read_back(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Roles and texts of all turns, and the text under the loss mask, from rendered chats."""
    pieces = F.split("formatted", "</turn>\n")
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, r"^<([^>]*)>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<[^>]*>\n", "")).alias("text")))
    masked = F.transform("loss", lambda s: F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    return chats.select(conversation, turns.alias("turns"), unescape(F.array_join(masked, "")).alias("learned"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Number of turns, and lengths and digests of what ``read_back`` returns."""
    told = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(chats, conversation).select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
