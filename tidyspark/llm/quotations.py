"""Rebuilds conversations from messages that quote each other.

Each line's quote marks give its level. Runs of lines at one level form passages. A quoted passage is
traced to the latest earlier message that wrote it, which makes that message the one replied to. Where
no whole passage can be traced, its single lines are.
Following the replies upwards gives the conversation, in which every message keeps only its own words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.storage import stored

MARKS = r"^(?:[ \t]?>)+"
STRETCHES = 1024


def message_lines(messages: DataFrame) -> DataFrame:
    """``message_id``, ``line_no``, ``level`` (0: own words) and ``line`` without its quote marks."""
    lines = messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\r?\n")).alias("line_no", "raw"))
    marks = F.regexp_extract("raw", MARKS, 0)
    return lines.select("message_id", "line_no", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace("raw", MARKS + " ?", "").alias("line"))


def passages(lines: DataFrame) -> DataFrame:
    """Runs of filled lines at one level: ``message_id``, ``level``, ``whole`` and ``passage``, a hash of the normalised text.

    Runs of several lines give a further row for each line, in which ``whole`` is false. Letter case, line breaks and the amount of white space do not matter.
    """
    order = Window.partitionBy("message_id").orderBy("line_no")
    filled = F.trim(F.regexp_replace("line", r"\s+", " "))
    runs = lines.withColumn("line", filled).withColumn("new", ((F.col("line") == "") | (F.col("level") != F.coalesce(F.lag("level").over(order), F.lit(-1)))).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(order)).where("line != ''")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: F.lower(x["line"]))
    texts = runs.groupBy("message_id", "run", "level").agg(in_order.alias("lines"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("text")))
    single = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))
    parts = texts.select("message_id", "level", F.inline(F.when(F.size("lines") > 1, F.concat(whole, single)).otherwise(whole)))
    return parts.select("message_id", "level", "whole", F.sha2("text", 256).alias("passage"))


def quotation_links(found: DataFrame) -> DataFrame:
    """``message_id``, ``level``, ``whole`` and ``source_id``: the latest earlier message with the quoted passage among its own words.

    The history of a passage is cut into stretches of ids. Each stretch is searched by itself and
    hands its latest source on to the next, so that a passage found everywhere keeps no task busy alone.
    """
    bounds = found.agg(F.min("message_id").alias("low"), F.max("message_id").alias("high")).first()
    if bounds["low"] is None:
        return found.select("message_id", "level", "whole", F.col("message_id").alias("source_id")).limit(0)
    width = (bounds["high"] - bounds["low"]) // STRETCHES + 1
    events = found.distinct().withColumn("stretch", F.floor((F.col("message_id") - bounds["low"]) / width)).withColumn("source", F.when(F.col("level") == 0, F.col("message_id")))
    # RANGE ... 1 PRECEDING leaves out the message itself.
    earlier = Window.partitionBy("passage", "stretch").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = events.groupBy("passage", "stretch").agg(F.max("source").alias("latest")).select("passage", "stretch", F.max("latest").over(before).alias("handed_on"))
    traced = events.withColumn("here", F.max("source").over(earlier)).where("level > 0").join(stored(handed_on.where("handed_on is not null"), "sources"), ["passage", "stretch"], "left")
    return traced.select("message_id", "level", "whole", F.coalesce("here", "handed_on").alias("source_id")).where("source_id is not null")


def conversations(messages: DataFrame) -> DataFrame:
    """Every message in its conversation, without quotes.

    ``messages`` has ``message_id`` (long, unique, in the order of writing) and ``text``. Returns
    ``conversation_id`` (the first message's id), ``turn`` (0 for the first message, one more for each
    reply), ``message_id``, ``reply_to`` and ``text``. Sorted by conversation, turn and id, replies
    follow what they answer. Sources of whole passages count
    before those of single lines, then the least deeply quoted, then the latest. A
    message without a traced quote starts a conversation. NULL text becomes ''.
    """
    lines = stored(message_lines(messages), "message-lines")
    links = quotation_links(stored(passages(lines), "passages"))
    parents = links.groupBy("message_id").agg(F.max(F.struct("whole", -F.col("level"), "source_id"))["source_id"].alias("reply_to"))
    own = F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("level") == 0, F.struct("line_no", "line")))), lambda x: x["line"]), "\n")
    words = lines.groupBy("message_id").agg(F.regexp_replace(own, r"^\s+|\s+$", "").alias("text"))
    replies = stored(words.select("message_id").join(parents, "message_id", "left"), "replies")
    is_reply = F.col("reply_to").isNotNull()
    ancestors = stored(replies.select("message_id", F.coalesce("reply_to", "message_id").alias("top"), is_reply.cast("int").alias("turn"), (~is_reply).alias("arrived")), "ancestors")
    while ancestors.where("not arrived").head(1):
        # Each pass doubles the distance that a message sees upwards; those that see the first message rest.
        above = ancestors.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("turn").alias("more"))
        climbing = ancestors.where("not arrived").join(above, "top").select("message_id", F.col("higher").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), (F.col("more") == 0).alias("arrived"))
        ancestors = stored(ancestors.where("arrived").union(climbing), "ancestors")
    return ancestors.join(replies, "message_id").join(words, "message_id").select(F.col("top").alias("conversation_id"), "turn", "message_id", "reply_to", "text")
