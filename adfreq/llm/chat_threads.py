"""Chat conversations from messages that quote each other.

Mail-like messages answer by quoting: a line's leading ``>`` signs tell its
level.  Level one comes from the message that is answered, deeper levels from
those before it, and each may be quoted in part.  Hashing the passages of every
level and every message's own text, whole and in pieces, links answers to their
originals by a join; following the links gives the conversation and the order of
replies, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfreq.llm.storage import stored

SPAN = 512  # message ids
MARKS = r"^(\s*>)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def passage(text: Column, level: Column | int, gap: str | None = None) -> Column:
    """The lines of a text at one quote level, without their marks.  ``gap``
    stands where a line of another level was."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.when(_level(line) == level, F.regexp_replace(line, MARKS + " ?", "")).otherwise(F.lit(gap)),
    )
    return F.trim(F.array_join(lines, "\n"))


def _pieces(passage: Column) -> Column:
    """A passage and its paragraphs, lines and sentences: for each the hash
    ``words``, whatever its letter case and line breaks, its length ``size``,
    its number of blanks and whether it is the whole passage."""
    cuts = [F.split(passage, at) for at in (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+")]
    plain = F.transform(F.concat(F.array(passage), *cuts), lambda x: F.lower(F.trim(F.regexp_replace(x, r"\s+", " "))))
    return F.transform(
        F.filter(F.array_distinct(plain), lambda x: x != ""),
        lambda x, i: F.struct(
            F.xxhash64(x).alias("words"), F.length(x).alias("size"),
            F.regexp_count(x, F.lit(" ")).alias("blanks"), (i == 0).alias("whole"),
        ),
    )


def _latest_originals(own: DataFrame, part_words: int) -> DataFrame:
    """(message_id, reply_to): the message that each one answers.

    The ids are cut into spans.  A quote looks into its own span, then at the
    last original of the spans before, so a passage that a third of all
    messages say is still shared out over many tasks.
    """
    told = own.select("list_id", "message_id", F.lit(0).alias("level"), F.inline(_pieces(passage(F.col("text"), 0, ""))))
    levels = F.array_distinct(F.transform(F.split("text", "\n"), _level))
    asked = own.select("list_id", "message_id", "text", F.explode(levels).alias("level")).where("level > 0")
    asked = asked.select("list_id", "message_id", "level", F.inline(_pieces(passage(F.col("text"), F.col("level"), ""))))
    asked = asked.where(F.col("whole") | (F.col("blanks") >= part_words - 1))
    group, span = ("list_id", "words"), F.floor(F.col("message_id") / SPAN).alias("span")
    both = stored(told.union(asked).drop("blanks").dropna().select("*", span), "quotable-pieces")
    said = F.col("level") == 0
    latest = {"same": F.max(F.when(said & F.col("whole"), F.col("message_id"))), "part": F.max(F.when(said, F.col("message_id")))}

    before = Window.partitionBy(*group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy(*group, "span").agg(*(x.alias(c) for c, x in latest.items()), F.bool_or(~said).alias("asked"))
    spans = spans.select(*group, "span", "asked", *(F.max(c).over(before).alias("older_" + c) for c in latest))
    spans = spans.where("asked AND older_part IS NOT NULL").drop("asked")
    within = Window.partitionBy(*group, "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumns({c: x.over(within) for c, x in latest.items()}).where(~said)
    found = near.join(spans, [*group, "span"], "left").withColumn("reply_to", F.coalesce("same", "older_same", "part", "older_part"))
    # The lowest level first, there the longest piece.
    first = F.min(F.struct("level", (-F.col("size")).alias("less"), (-F.col("reply_to")).alias("back")))
    return found.where("reply_to IS NOT NULL").groupBy("message_id").agg((-first["back"]).alias("reply_to"))


def link_replies(messages: DataFrame, part_words: int = 3) -> DataFrame:
    """``messages`` (message_id, list_id, role, text) as conversations:
    message_id, ``conversation_id`` (the message that opened it), ``depth``
    (replies up to it), ``reply_to``, role and ``content`` without quotes.

    A message answers an earlier one of its list, by message_id, that says what
    it quotes: the whole quote of a level, or a paragraph, line or sentence of
    at least ``part_words`` words.  The lowest level with an original decides, so a
    reply whose direct original is missing follows the older message that it
    also quotes; in it the longest piece.  If several messages say that piece,
    it is the latest that says nothing else, or else the latest.

    Without a quote, or if no original is there, a message opens a conversation.
    Null texts have empty content.  Rows equal in all four columns are one
    message.  Rows without a message_id or list_id can't be linked and open
    their own.
    """
    own = messages.select("message_id", "list_id", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    own = stored(own, "messages")

    links = stored(_latest_originals(own, part_words), "replies")

    # Each round doubles the number of replies that a step goes back.  Paths that
    # have reached the opening message take no part in later rounds.
    paths = links.select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    while True:
        above = paths.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("on"))
        longer = paths.where("open").join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("on", F.lit(False)).alias("open"),
        )
        paths = stored(longer.union(paths.where("NOT open")), "reply-paths")
        if paths.where("open").isEmpty():
            break
    return own.join(links, "message_id", "left").join(paths.drop("open"), "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", "reply_to", "role", passage(F.col("text"), 0).alias("content"),
    )
