"""Dialogues as training texts: each participant in turn is the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import null_safe_join, read_table
from ledgerline.operators.modeling import assign_surrogate_key

#: Dialogues of more messages are rendered in parts of so many, so that none is gathered whole whatever its length.
PART = 1024
SYSTEM, UNNAMED = "system", "unknown"
BEGIN, STOP = "<|begin|>", "<|end|>"


def render_message(role: Column, speaker: Column, text: Column) -> tuple[Column, Column]:
    """Header and body of a message, as ``speaker`` sees it.

    The speaker's own messages are the assistant's, those of others a named
    user's.  Markers within names and texts are taken apart, so that no text can
    pose as a message.
    """
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(plain(role), r"\s+", " ")
    header = F.when(role == SYSTEM, F.lit(SYSTEM)).when(role == speaker, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit(BEGIN), header, F.lit("\n")), F.concat(plain(text), F.lit(STOP), F.lit("\n"))


def repeat_opening(messages: DataFrame) -> DataFrame:
    """The system messages before anyone speaks, once for each later part of their dialogue."""
    place = F.struct(F.col("turn").isNull().alias("last"), "turn", "role")
    begun = messages.where(F.col("role") != SYSTEM).groupBy("conv_id").agg(F.min(place).alias("begun"))
    opening = null_safe_join(messages.where(F.col("role") == SYSTEM), begun, ["conv_id"]).where(place < F.col("begun"))
    parts = messages.select("conv_id", F.col("part").alias("later")).distinct()
    repeated = null_safe_join(opening, parts, ["conv_id"]).where("later > part")
    return repeated.withColumn("part", F.col("later")).select(messages.columns)


def number_parts(messages: DataFrame, length: int) -> DataFrame:
    """``messages`` with ``part``: how many stretches of ``length`` messages come before in the dialogue.

    All messages are numbered in one order over many tasks, so a dialogue of any
    length is never in a single one.
    """
    ordered = messages.withColumn("_last", F.col("turn").isNull())
    numbered = assign_surrogate_key(ordered, ["conv_id", "_last", "turn", "role", "text"], "_number").drop("_last")
    firsts = numbered.groupBy("conv_id").agg(F.min("_number").alias("_first"))
    part = F.floor((F.col("_number") - F.col("_first")) / length)
    return null_safe_join(numbered, firsts, ["conv_id"]).withColumn("part", part).drop("_number", "_first")


def rotate_perspectives(messages: DataFrame, part: int | None = None) -> DataFrame:
    """One text for each participant of each dialogue: ``conv_id``, ``speaker``, ``part``, ``text``, ``spans``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``spans``
    lists ``start`` and ``end``, in characters, of what the speaker says; only
    that is to be learned.  Repeated rows count once; several messages of a turn
    follow each other by role and text, and those without a turn come last.  A
    null role is an unknown participant and a null text is empty.  System
    messages set the scene and have no perspective of their own, so a dialogue of
    nothing else gives no text.  Dialogues are rendered whole, or with ``part`` in
    parts of so many messages; the system messages that open a dialogue head each
    of its parts.  Further columns are ignored.
    """
    cleaned = messages.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    if part is None:
        cleaned = cleaned.withColumn("part", F.lit(0).cast("long"))
    else:
        cleaned = number_parts(cleaned, part)
        cleaned = cleaned.unionByName(repeat_opening(cleaned))
    speakers = cleaned.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    header, body = render_message(F.col("role"), F.col("speaker"), F.col("text"))
    told = null_safe_join(cleaned, speakers, ["conv_id"]).select("*", header.alias("header"), body.alias("body"))
    dialogue = ["conv_id", "speaker", "part"]
    order = Window.partitionBy(*dialogue).orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = told.withColumns({"position": F.row_number().over(order), "end": F.sum(F.length("header") + F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    # The line break after the end marker isn't the speaker's.
    span = F.when(F.col("role") == F.col("speaker"), F.struct((F.col("end") - F.length("body")).alias("start"), (F.col("end") - 1).alias("end")))
    pieces = F.array_sort(F.collect_list(F.struct("position", F.concat("header", "body").alias("text"))))
    return placed.groupBy(*dialogue).agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"), F.array_sort(F.collect_list(span)).alias("spans"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(read_table(spark, folder, "conversations"), PART)
