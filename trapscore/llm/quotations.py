"""Quotation linking: conversations rebuilt from what messages quote of each other.

Replies mark quoted lines with ``>``, once for every level of nesting. Lines are
compared in a normal form (lower case, single spaces). A quoted passage is hashed
with the deeper quotes inside it and joined with the first message that reads the
same, so messages that share their own text are told apart by what they answer.
Only a passage that is no whole message is looked up line by line. The origin of a
message's outermost quotes is its parent. Parents lead to the message that began
the conversation, and quotes are removed from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapscore.llm.texts import stage

_MARKS = r"^((?:[ \t]*>)+)"
_UNQUOTED = r"(?md)^(?![ \t]*>).*(?:\n|\z)"


def quote_level(line: Column) -> Column:
    """Number of quote marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def passage(line: Column) -> Column:
    """A line without quote marks, in lower case and with single spaces."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def _lines() -> Column:
    return F.split("text", "\r?\n")


def _read(text: Column) -> Column:
    """Level, hash and length of every line with words."""
    lines = F.transform(F.split(text, "\r?\n"), lambda line: F.struct(quote_level(line).alias("level"), passage(line).alias("words")))
    return F.transform(F.filter(lines, lambda line: line["words"] != ""), lambda line: F.struct(
        line["level"].alias("level"), F.xxhash64(line["words"]).alias("hash"), F.length(line["words"]).alias("size")))


def _key(lines: Column, less: int = 0) -> Column:
    """Hash of successive lines and their levels, ``less`` levels further out."""
    return F.xxhash64(F.transform(lines, lambda line: F.struct(line["level"] - less, line["hash"])))


def _first(messages: DataFrame) -> DataFrame:
    """The first message for each ``key``, so a text that many messages share multiplies nothing."""
    return messages.groupBy("key").agg(F.min(F.struct("sent", "message_id")).alias("origin"))


def parents(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes an earlier one.

    The parent is the origin of the outermost quotes; among several, the one with
    most quoted text, then the latest.
    """
    read = messages.select("message_id", "sent", _read(F.col("text")).alias("lines"))
    # Replies may leave out the deepest quotes, so a message has a key for each level down to which it can be quoted.
    whole = _first(read.select("message_id", "sent", F.explode(F.transform(
        F.array_distinct("lines.level"), lambda deepest: _key(F.filter("lines", lambda line: line["level"] <= deepest)))).alias("key")))
    single = _first(read.select("message_id", "sent", F.explode(F.filter("lines", lambda line: line["level"] == 0)).alias("line"))
                        .select("message_id", "sent", F.col("line.hash").alias("key")))

    # A passage ends where a line is not quoted. Answers may cut one message into several, so all together are tried too.
    parts = F.transform("passages", lambda lines: F.struct(lines.alias("lines"), F.lit(True).alias("part")))
    together = F.array(F.struct(F.flatten("passages").alias("lines"), F.lit(False).alias("part")))
    passages = F.filter(F.transform(F.split("text", _UNQUOTED), _read), lambda lines: F.size(lines) > 0)
    quoted = (messages.filter(F.col("text").contains(">")).select("message_id", "sent", passages.alias("passages"))
                      .select("message_id", "sent", F.explode(
                          F.when(F.size("passages") > 1, F.concat(parts, together)).otherwise(parts)).alias("quote"))
                      .select("message_id", "sent", "quote.*").withColumn("key", _key(F.col("lines"), less=1)))
    earlier = F.coalesce(F.col("origin") < F.struct("sent", "message_id"), F.lit(False))
    tried = quoted.join(whole, "key", "left").withColumn("found", earlier)
    by_passage = tried.filter("found").select(
        "message_id", F.array_min("lines.level").alias("level"), "origin",
        F.aggregate("lines.size", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    by_line = (tried.filter("part AND NOT found").select("message_id", "sent", F.explode("lines").alias("line"))
                    .groupBy("message_id", "sent", F.col("line.level").alias("level"), F.col("line.hash").alias("key"))
                    .agg(F.sum("line.size").alias("size"))
                    .join(single, "key").filter(earlier)
                    .groupBy("message_id", "level", "origin").agg(F.sum("size").alias("size")))
    best = F.max(F.struct((-F.col("level")).alias("near"), "size", "origin"))
    return by_passage.unionByName(by_line).groupBy("message_id").agg(best.alias("best")).select(
        "message_id", F.col("best.origin.message_id").alias("parent_id"))


def threads(links: DataFrame) -> DataFrame:
    """First message and number of replies up to it, for each ``message_id`` with a ``parent_id``.

    Each round doubles the distance looked back, so long conversations take few rounds.
    """
    paths = stage(links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth")), "paths")
    while True:
        further = paths.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = paths.join(further, "root", "left")
        paths = stage(joined.select("message_id", F.coalesce("next", "root").alias("root"),
                                    (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                    F.col("next").isNotNull().alias("moved")), "paths")
        if paths.filter("moved").isEmpty():
            return paths.drop("moved")
        paths = paths.drop("moved")


def conversations(messages: DataFrame) -> DataFrame:
    """Every message with its conversation, its place in the chain of replies and its own text.

    ``messages`` has ``message_id``, ``sent`` (anything that can be ordered) and
    ``text``. Ordering the result by ``conversation_id``, ``depth`` and ``sent`` puts
    each reply behind what it answers. A message that quotes nothing known begins a
    conversation. Rows that repeat an id count as one message; a null text stays null.
    """
    unique = stage(messages.filter("message_id IS NOT NULL").groupBy("message_id")
                           .agg(F.min(F.struct("sent", "text")).alias("m")).select("message_id", "m.sent", "m.text"), "messages")
    links = stage(parents(unique), "links")
    own = F.trim(F.array_join(F.filter(_lines(), lambda line: quote_level(line) == 0), "\n"))
    return (unique.join(links, "message_id", "left").join(threads(links), "message_id", "left")
                  .select(F.coalesce("root", "message_id").alias("conversation_id"),
                          F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "message_id", "parent_id", own.alias("text")))
