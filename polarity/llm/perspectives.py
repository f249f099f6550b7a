"""Multi-party dialogues rendered once from every speaker's point of view.

For each participant the same dialogue is written with that participant as the
assistant and everybody else as a user with a name, and only the assistant's
words are marked for training.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.sources.tables import materialize

PART_TURNS = 512
SYSTEM = "system"
UNNAMED = "unknown"


def _escape(text: Column) -> Column:
    """``text`` with one more backslash inside each ``<|``, so that it holds no marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _render(message: Column, speaker: Column) -> Column:
    """One message as seen by ``speaker``: role, name, content, and header and body as written."""
    name = message["name"]
    role = F.when(name == SYSTEM, F.lit(SYSTEM)).when(name == speaker, F.lit("assistant")).otherwise(F.lit("user"))
    header = F.concat(F.lit("<|im_start|>"), role,
                      F.when(role == "user", F.concat(F.lit(" name="), message["safe_name"])).otherwise(F.lit("")), F.lit("\n"))
    return F.struct(role.alias("role"), name.alias("name"), message["text"].alias("content"),
                    header.alias("header"), message["body"].alias("body"), (role == "assistant").alias("train"))


def _in_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Distinct ``rows`` with ``part``: their place in the dialogue's order over ``part_turns``.

    Rows are sorted over all tasks, so a dialogue may run through many of them;
    each task's rows are numbered on their own, after the dialogue's rows in earlier tasks.
    """
    order = ["conv_id", "turn", "name", "text"]
    # Written, since the bounds between tasks are sampled and could differ in a second run.
    placed = materialize(rows.distinct().repartitionByRange(*order).sortWithinPartitions(*order).select(
        *order, F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # At most one dialogue goes on in each task.
    before = placed.groupBy("conv_id", "task").agg(F.count("*").alias("n")).select(
        F.col("conv_id").alias("begun"), F.col("task").alias("later"), F.sum("n").over(earlier).alias("before")).where("before > 0")
    number = F.row_number().over(Window.partitionBy("conv_id", "task").orderBy("at")) - 1
    return placed.withColumn("number", number).join(
        F.broadcast(before), (F.col("task") == F.col("later")) & F.col("conv_id").eqNullSafe(F.col("begun")), "left").select(
        *order, F.floor((F.col("number") + F.coalesce("before", F.lit(0))) / part_turns).cast("long").alias("part"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every dialogue of ``turns`` (conv_id, turn, role, text) once per participant.

    Returns one row per dialogue, participant and part: ``conv_id, speaker,
    part, messages`` (role, name, content, train), ``text`` (the rendered
    dialogue) and ``mask`` (start and end, in characters of ``text``, of what is
    to be learnt: the speaker's own words and the closing marker).

    No text can open or close a message: inside ``text``, ``<|`` in names and
    contents has a backslash after its first character, and one more than before if it
    had some already.  In names, backslashes are doubled first and line feeds are
    written as ``\\n``.  ``messages`` has names and contents as they were.

    A part holds the messages from place ``part * part_turns`` up to the next
    multiple, whatever their turns' numbers, so that an endless dialogue is never gathered in one place; up to
    ``part_turns`` messages a dialogue is one row per speaker.  The participants
    are those of the whole dialogue.

    Messages are ordered by turn, then role, then text; exact repeats count
    once.  ``system`` messages keep their role and are no participant; a
    dialogue with nothing else gives one row with a null speaker and an empty
    mask.  A null role is the participant ``unknown``, a null text is empty, a
    null turn comes first, and rows with a null conv_id form one dialogue.
    Other columns are ignored, and a table without rows gives none.
    """
    rows = _in_parts(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(UNNAMED)).alias("name"),
        F.coalesce("text", F.lit("")).alias("text")), part_turns)
    people = rows.groupBy(F.col("conv_id").alias("dialogue")).agg(
        F.array_sort(F.collect_set(F.when(F.col("name") != SYSTEM, F.col("name")))).alias("speakers"))
    line = F.replace(F.replace("name", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    parts = rows.withColumn("safe_name", _escape(line)).withColumn("body", _escape(F.col("text"))).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "name", "text", "safe_name", "body"))).alias("turns"))
    # array_sort puts nulls inside a struct first, as the order of turns needs.
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("dialogue"))).select(
        "conv_id", "part", "turns", F.explode_outer("speakers").alias("speaker"))
    end = "<|im_end|>"
    views = views.withColumn("shown", F.transform("turns", lambda m: _render(m, F.col("speaker"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, m: Column) -> Column:
        begin = done["at"] + F.length(m["header"])
        stop = begin + F.length(m["body"]) + len(end)
        span = F.struct(begin.alias("start"), stop.alias("end"))
        return F.struct((stop + 1).alias("at"),
                        F.when(m["train"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return views.select(
        "conv_id", "speaker", "part",
        F.transform("shown", lambda m: F.struct(m["role"], m["name"], m["content"], m["train"])).alias("messages"),
        F.array_join(F.transform("shown", lambda m: F.concat(m["header"], m["body"], F.lit(end + "\n"))), "").alias("text"),
        F.aggregate("shown", start, step, lambda done: done["spans"]).alias("mask"))
