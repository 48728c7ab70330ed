"""Chat transcripts rebuilt from event logs and written in a chat template.

A log holds events of messages: whole texts, streamed deltas, edits and
regenerations.  The final text of a message is that of its last event that is
not a delta, with the deltas after it appended.  The messages of a conversation
are then written one after another between control strings.  Control strings
inside a text are broken up by a backslash, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, without their last character.
_CONTROL = r"(<\|im_start\||<\|im_end\||<\|endoftext\||</?s|<</?SYS>|\[/?INST)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL + r"(\\*)([>\]])", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL + r"(\\*)\\([>\]])", "$1$2$3")


def messages_as_events(messages: DataFrame) -> DataFrame:
    """Finished messages (conv_id, turn, role, text) as a log with one event each.

    Every row is a message of its own, also if a turn is repeated or null; rows of
    one turn are ordered by role and text."""
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return messages.select("conv_id", number.alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def rebuild(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) from a log with columns conv_id, message, seq,
    kind, role and text.

    ``kind`` is "delta" for text to append; any other kind, such as "message", "edit"
    or "regenerate", starts the message's text anew.  Null texts are empty.  The role
    is the last one given, or empty.  Events that are equal in seq are taken in the
    order of kind, role and text; an event that was delivered twice counts once."""
    event = F.struct("seq", F.when(F.col("kind") == "delta", 1).otherwise(0).alias("delta"), "kind", "role", "text")
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.array_distinct(F.collect_list(event))).alias("log"))
    fresh = F.coalesce(F.array_max(F.transform("log", lambda e, k: F.when(e.delta == 0, k))), F.lit(0))
    last = F.slice("log", fresh + 1, F.size("log"))
    role = F.try_element_at(F.filter(F.col("log.role"), lambda r: r.isNotNull()), F.lit(-1))
    text = F.array_join(F.transform(last, lambda e: F.coalesce(e.text, F.lit(""))), "")
    return log.select("conv_id", "message", F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, and loss, the places
    (start from 0, length, in characters) of the texts by role ``learn``.

    A conversation is one training text, so its messages meet in one row.  Line
    breaks in a role become spaces."""
    head = F.concat(F.lit(START), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    body = F.coalesce(escape(F.col("text")), F.lit(""))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    piece = F.concat("head", "body", F.lit(f"{END}\n"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length(piece)).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == learn, F.struct(begin.cast("int").alias("start"), F.length("body").alias("length")))
    rows = parts.select("conv_id", F.struct("message", piece.alias("piece"), span.alias("span")).alias("part"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conv_id", F.array_join("parts.piece", "").alias("formatted"), F.filter("parts.span", lambda s: s.isNotNull()).alias("loss")
    )


def read_back(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def one(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(piece, F.length(role) + 2)).alias("text"),
        )

    return F.transform(pieces, one)


def digests(chats: DataFrame) -> DataFrame:
    """What ``render`` wrote, read back and summed up for each conversation."""
    turns = F.array_join(F.transform(read_back(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.transform("loss", lambda s: unescape(F.substr("formatted", s.start + 1, s.length)))
    learned = F.array_join(learned, "")
    return chats.select(
        "conv_id",
        F.size(read_back(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
