"""Chat conversations as one training string, with typed content parts.

A turn's content is a list of parts: text, or an image, audio clip or document
that is attached.  Flattening visits the parts in order: text is written out,
an attachment leaves a placeholder, and its reference goes to the
conversation's attachments, in the order of the placeholders, with the number of
tokens the placeholder expands to.

Layout of a conversation, turn after turn::

    <|turn|>ROLE<|says|>CONTENT<|end|>

and of a placeholder ``<|attached:image|>``.

Control strings start with ``<|``.  Where a role or text holds ``<``, any number
of backslashes and ``|``, one more backslash is put in, so a text can't be taken
for a control string and reading it back is exact.  Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens for one unit of an attachment: an image tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<kind:string,text:string,reference:string,units:int>>"
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """Content of a single text part; a null text is empty."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text.cast("string"), F.lit("")).alias("text"), nothing.cast("string").alias("reference"), nothing.cast("int").alias("units"))
    return F.array(part).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts as one, so that no control string can arise between them."""

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        text = F.concat(*(F.coalesce(p["text"], F.lit("")) for p in (last, part)))
        both = F.struct(F.lit("text").alias("kind"), text.alias("text"), part["reference"].alias("reference"), part["units"].alias("units"))
        follows = (F.size(done) > 0) & _is_text(last) & _is_text(part)
        return F.when(follows, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(both))).otherwise(F.concat(done, F.array(part))).cast(PARTS)

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(PARTS), add))


def _tokens(part: Column) -> Column:
    known = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.coalesce(F.try_element_at(known, part["kind"]), F.lit(1)) * F.coalesce(part["units"], F.lit(1))


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", parts_column: str = "parts") -> DataFrame:
    """One row for each conversation: its id and

    * ``n_turns``,
    * ``formatted``, the whole string,
    * ``segments``, the string in pieces with ``loss`` true for the
      assistant's own text, which is what a model learns from,
    * ``attachments``: ``kind``, ``reference`` and ``tokens`` by placeholder,
    * ``attachment_tokens``, their sum.

    Turns go by turn number, null first; turns with the same number by role and
    content, and repeated rows stay.  A null role or part text is empty, a turn
    with null or no parts has no content, an unknown kind expands to one token
    a unit.  Turns with a null id form one conversation.  Other columns are ignored.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    content = F.transform(
        _joined_texts(F.coalesce("parts", F.array().cast(PARTS))),
        lambda p: F.struct(
            F.when(_is_text(p), escaped(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|attached:"), escaped(p["kind"]), F.lit("|>"))).alias("text"),
            (_is_text(p) & (role == LEARNT_ROLE)).alias("loss"),
        ),
    )
    attached = F.transform(F.filter("parts", lambda p: ~_is_text(p)), lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), _tokens(p).alias("tokens")))
    head = F.array(F.struct(F.concat(F.lit(TURN), escaped(role), F.lit(SAYS)).alias("text"), F.lit(False).alias("loss")))
    tail = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).cast("string").alias("role"), F.col(parts_column).cast(PARTS).alias("parts"))
    said = rows.select("id", F.struct("turn", role.alias("role"), F.concat(head, content, tail).alias("segments"), F.coalesce(attached, F.array()).alias("attached")).alias("said"))
    chats = said.groupBy("id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    chats = chats.select("id", F.size("said").cast("bigint").alias("n_turns"), F.flatten("said.segments").alias("segments"), F.flatten("said.attached").alias("attachments"))
    total = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda a, x: a + x["tokens"])
    return chats.select(F.col("id").alias(id_column), "n_turns", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments", total.alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``.

    Placeholders stay in the text.
    """
    turns = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(
        F.slice(turns, 2, F.size(turns)),
        lambda t: F.struct(
            unescaped(F.substring_index(t, SAYS, 1)).alias("role"),
            unescaped(F.replace(F.substring_index(t, SAYS, -1), F.lit(END), F.lit(""))).alias("text"),
        ),
    )


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
