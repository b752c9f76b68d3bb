"""Formatting conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trained on. Turns after the last reply make a
final example without a target, so nothing of a conversation is lost.

The template writes a turn as ``### role: text </turn>``. Inside roles and texts,
a backslash is put before each backslash, between adjacent hashes and into
``</turn>``, so no text can pass for a part of the template, and removing the
escapes gives back the exact text.

Everything here is built from DataFrame functions. A conversation is gathered
into one row, as its digest and its longest context need it in one piece anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which nothing can be taken for the template's control strings."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    apart = F.regexp_replace(doubled, "#(?=#)", r"#\\")
    return F.replace(apart, F.lit(END), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """One turn in the template; the colon ends the role, so colons in roles are escaped too."""
    name = F.replace(escape(role), F.lit(":"), F.lit("\\:"))
    return F.concat(F.lit("### "), name, F.lit(": "), escape(text), F.lit(f" {END}\n"))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, example, context, target): one per assistant turn, and one for a rest without reply.

    ``context`` holds the formatted turns before the target and the opening of
    the reply; ``target`` is the formatted rest, the only trainable part, or NULL.

    Defined results: NULL roles and texts count as empty; turns are ordered by
    ``turn`` (NULL first), then role and text, and repeated rows are repeated
    turns; a NULL ``conv_id`` is one conversation; other columns play no part.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = gathered.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"]).alias("roles"),
        F.transform("turns", lambda t: format_turn(t["role"], t["text"])).alias("written"),
    )
    last = F.size("roles") - 1
    # One example ends at each assistant turn, and one at the last turn, whatever it is.
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("roles", i) == TARGET_ROLE) | (i == last))
    exploded = written.select("conv_id", "roles", "written", F.posexplode(ends).alias("example", "end"))
    before = F.array_join(F.slice("written", F.lit(1), F.col("end")), "")
    final = F.get("written", F.col("end"))
    opening = F.lit(len(f"### {TARGET_ROLE}: "))
    is_target = F.get("roles", F.col("end")) == TARGET_ROLE
    return exploded.select(
        "conv_id",
        "example",
        F.when(is_target, F.concat(before, F.substring(final, F.lit(1), opening))).otherwise(F.concat(before, final)).alias("context"),
        F.when(is_target, F.substring(final, opening + 1, F.char_length(final))).alias("target"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of formatted text as an array of (role, text), unescaped and in order."""
    pieces = F.filter(F.split(formatted, f" {END}\n"), lambda piece: piece != "")
    header = r"(?s)^### ((?:[^\\:]++|\\.)*+): (.*)$"
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.regexp_extract(piece, header, 1)).alias("role"),
            unescape(F.regexp_extract(piece, header, 2)).alias("text"),
        ),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: turns, trained text and their digests.

    The longest example has all turns. The trained text is every target in order,
    without the template's end of turn.
    """
    reply = unescape(F.substring("target", F.lit(1), F.char_length("target") - len(f" {END}\n")))
    parts = examples.select("conv_id", "example", "context", "target", F.coalesce(reply, F.lit("")).alias("reply"))
    whole = F.concat("context", F.coalesce("target", F.lit("")))
    gathered = parts.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "").alias("trained"),
    )
    turns = gathered.select("conv_id", "formatted", "trained", read_turns(F.col("formatted")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
