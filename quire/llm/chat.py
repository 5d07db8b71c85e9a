"""Chat logs folded into conversations and rendered as training text.

A log holds one event per row: ``delta`` adds text to a message, ``edit`` and
``regenerate`` replace what the message had so far. Events are gathered per
message in their sequence; the text is that of the last replacement and the
deltas after it. An event that is delivered again changes nothing. Messages are rendered in order between control strings, with
the assistant's texts under the loss mask. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates and tokenizers give a meaning; texts never hold them unescaped.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _control(backslash: str) -> str:
    """The first character of a control string, then ``backslash`` and any number of further ones before the rest."""
    return "|".join(f"(?<={re.escape(c[0])}){backslash}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS)


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside every control string, after its first character."""
    return F.regexp_replace(text, F.lit(_control("")), F.lit("\\\\"))


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, F.lit(_control("\\\\")), F.lit(""))


def folded(events: DataFrame) -> DataFrame:
    """(``conv_id``, ``message``, ``role``, ``text``) from (``conv_id``, ``message``, ``role``, ``seq``, ``kind``, ``text``).

    Null texts are empty and unknown kinds count as deltas. Equal events of a
    message count once. Events without ``seq`` come first, in the order of
    their kind and text; of events with the same ``seq``, replacements come
    last. The role is that of the first event.
    """
    event = F.struct("seq", F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("anew"), F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    # how many events there are from the last replacement on; 0 without one
    last = F.array_position(F.reverse(F.col("log.anew")), True).cast("int")
    return messages.withColumn("last", F.when(last > 0, last).otherwise(F.size("log"))).select(
        "conv_id", "message", F.col("log")[0]["role"].alias("role"),
        F.array_join(F.slice("log.text", -F.col("last"), F.col("last")), "").alias("text"),
    )


def rendered(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(``conv_id``, ``formatted``, ``loss``): one text per conversation and the spans to learn.

    Each message is its role (percent-encoded; null: empty), a line break and
    its escaped text between ``START`` and ``END``. ``loss`` lists ``start``
    and ``length`` in characters of the texts of ``learned_role``.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    parts = parts.withColumn("part", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("part").cast("long")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == learned_role, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    rows = F.array_sort(F.collect_list(F.struct("message", "part", "span")))
    return parts.withColumn("span", span).groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join("rows.part", "").alias("formatted"), F.array_compact("rows.span").alias("loss")
    )


def turns_of(formatted: Column) -> Column:
    """The (``role``, ``text``) structs that a rendered conversation was made from."""
    parts = F.split(formatted, re.escape(START))
    tail = len(END) + 1

    def turn(part: Column) -> Column:
        at = F.instr(part, "\n")
        return F.struct(
            F.url_decode(F.substring(part, F.lit(1), at - 1)).alias("role"),
            unescaped(F.substring(part, at + 1, F.length(part) - at - tail)).alias("text"),
        )

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def formatted_digests(events: DataFrame) -> DataFrame:
    """What each rendered conversation holds, read back from the rendered text."""
    texts = rendered(folded(events)).select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return texts.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
