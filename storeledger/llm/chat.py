"""Chat formatting with a grammar round trip.

A conversation is rendered as

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n      (one such block per turn)

and read back by a deterministic parser. Where the recovered turns differ
from the source, because a text or role carries a control string of its own,
the conversation is rendered again with its contents escaped, after which
the round trip is exact:

* in a text, one backslash is added inside every `<|`, `<\\|`, `<\\\\|` …, so no
  escaped text holds `<|`; the parser takes one away;
* in a role, `%`, `|` and line breaks become `%25`, `%7C` and `%0A`.

The parser ends a text at any `<|` and always unescapes, so contents that
hold some other control string, or that merely look escaped, also fail the
first comparison and are escaped.

Everything is built-in SQL functions. One conversation is one training
example and is assembled as one value. Turns are ordered by number, then
role and text, which settles repeated turn numbers. NULL roles and texts are
empty; rows without a conversation id form one conversation. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _escaped_text(c: Column) -> Column:
    return F.regexp_replace(c, r"<(\\*)\|", r"<$1\\|")


def _plain_text(c: Column) -> Column:
    return F.regexp_replace(c, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(c: Column) -> Column:
    for raw, code in (("%", "%25"), ("|", "%7C"), ("\n", "%0A")):
        c = F.replace(c, F.lit(raw), F.lit(code))
    return c


def _plain_role(c: Column) -> Column:
    for raw, code in (("\n", "%0A"), ("|", "%7C"), ("%", "%25")):
        c = F.replace(c, F.lit(code), F.lit(raw))
    return c


def _render(turns: Column, escape: bool) -> Column:
    def block(t: Column) -> Column:
        role = _escaped_role(t["role"]) if escape else t["role"]
        text = _escaped_text(t["text"]) if escape else t["text"]
        return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))
    return F.array_join(F.transform(turns, block), "")


def _blocks(formatted: Column) -> Column:
    """Role and raw text of each block, still escaped. Contents end at any `<|`, which only the template may write."""
    def read(b: Column) -> Column:
        line = F.substring_index(b, "\n", 1)
        return F.struct(F.substring_index(line, "<|", 1).alias("role"),
                        F.substring_index(F.substr(b, F.char_length(line) + 2), "<|", 1).alias("text"))
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), read)


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>."""
    return F.transform(_blocks(formatted), lambda b: F.struct(
        _plain_role(b["role"]).alias("role"), _plain_text(b["text"]).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where a model is trained: start (from 0) and length, in characters, of each text by `role`."""
    none = F.array().cast("array<struct<start:int,length:int>>")
    def step(acc: Column, b: Column) -> Column:
        start = acc["at"] + len(START) + F.char_length(b["role"]) + 1
        size = F.char_length(b["text"])
        span = F.array(F.struct(start.cast("int").alias("start"), size.cast("int").alias("length")))
        return F.struct((start + size + len(END)).cast("int").alias("at"),
                        F.when(_plain_role(b["role"]) == role, F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))
    return F.aggregate(_blocks(formatted), F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                       lambda acc: acc["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, escaped (whether contents had to be escaped), loss_spans."""
    text = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    source = F.transform(F.sort_array(F.collect_list(text)), lambda t: F.struct(t["role"], t["text"]))
    convs = turns.groupBy("conv_id").agg(source.alias("_turns")).withColumn("_plain", _render(F.col("_turns"), False))
    same = parse_turns(F.col("_plain")) == F.col("_turns")
    return (convs.withColumn("escaped", ~same)
            .withColumn("formatted", F.when(F.col("escaped"), _render(F.col("_turns"), True)).otherwise(F.col("_plain")))
            .select("conv_id", "formatted", "escaped", loss_spans(F.col("formatted")).alias("loss_spans")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its text: turns, loss text and digests."""
    out = format_conversations(turns)
    read = parse_turns(F.col("formatted"))
    said = F.array_join(F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("loss_spans", lambda s: _plain_text(
        F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return out.withColumn("_loss", trained).select(
        "conv_id", F.size(read).cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("_loss").cast("bigint").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "escaped")
