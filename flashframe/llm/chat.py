"""Training samples from conversations of several speakers, one for each point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashframe.llm.tables import stored
from flashframe.sources.tables import read_table

#: Turns rendered into one row; longer conversations go on in further parts.
TURNS_PER_PART = 256


def _unmarked(text: Column) -> Column:
    """``text`` with a blank inside any turn mark that it holds, so that no speaker can end a turn or begin another's."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")


def _rendered(turn: Column, viewer: Column) -> Column:
    """A turn's header, text and end: the viewer speaks as the assistant, others as named users."""
    speaker = F.coalesce(turn["speaker"], F.lit("unknown"))
    header = (
        F.when(turn["speaker"] == viewer, "<|im_start|>assistant\n")
        .when(speaker == "system", "<|im_start|>system\n")
        .otherwise(F.concat(F.lit("<|im_start|>user name="), _unmarked(F.translate(speaker, "\n", " ")), F.lit("\n")))
    )
    return F.struct(
        (turn["speaker"] == viewer).alias("own"),
        header.alias("header"),
        F.coalesce(_unmarked(turn["text"]), F.lit("")).alias("text"),
    )


def _in_parts(said: DataFrame) -> DataFrame:
    """Adds ``part``: turns in their order, ``TURNS_PER_PART`` to a part of each conversation.

    All turns are sorted at once, so that a long conversation is spread over many tasks whatever its turn
    numbers are. Each task's stretch of a long conversation is then told how many turns come before it.
    """
    order = ["conv_id", F.col("turn").isNull(), "turn", "speaker", "text"]
    rows = stored(said.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "turns")
    task = F.shiftright("at", 33)  # the id's upper bits; the lower ones count a task's rows
    stretches = rows.groupBy(F.col("conv_id").alias("of"), task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    long = stretches.select("of", "task", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("all"))
    long = long.where(F.col("all") > TURNS_PER_PART)
    joined = rows.join(long, F.col("conv_id").eqNullSafe(F.col("of")) & (task == F.col("task")), "left")
    number = F.coalesce(F.col("at") - F.col("first") + F.col("before"), F.lit(0))
    return joined.select(*said.columns, F.floor(number / TURNS_PER_PART).cast("long").alias("part"))


def rotated(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Renders every conversation of ``turns`` (``conv_id, turn, text`` and the speaker's column)
    once for each participant, who takes the assistant's place.

    Returns ``conv_id, assistant, part, n_turns, text, loss_spans``. ``loss_spans`` are the
    ``start, length`` in characters of what the assistant has to learn: its texts and their end
    marks. The others' turns, masked in training, are users with names. ``system`` gives
    instructions and is no participant, so a conversation of it alone gives no rows.

    Turns are ordered by number, then speaker and text; turns without a number come last. A row that
    repeats another in all four columns is the same turn, delivered twice, and is
    rendered once. A null text is an empty turn, a null speaker a user named ``unknown``.
    Turn marks inside texts and names get a blank, so they mark nothing.
    A long conversation is rendered in parts of 256 turns, so no row grows with it.
    Other columns are not carried.
    """
    said = turns.select("conv_id", "turn", F.col(speaker).cast("string").alias("speaker"), "text").distinct()
    said = _in_parts(said)
    people = (
        said.where("speaker IS NOT NULL AND speaker <> 'system'")
        .select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant"))
        .distinct()
    )
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "speaker", "text")
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    end = "<|im_end|>\n"
    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"),
    )

    def add_span(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["header"])
        length = F.length(t["text"]) + len(end)
        span = F.struct(begin.cast("long").alias("start"), length.cast("long").alias("length"))
        spans = F.when(t["own"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((begin + length).cast("long").alias("at"), spans.alias("spans"))

    lines = F.transform("turns", lambda t: _rendered(t, F.col("assistant")))
    return views.withColumn("lines", lines).select(
        "conv_id",
        "assistant",
        "part",
        F.size("lines").alias("n_turns"),
        F.array_join(F.transform("lines", lambda t: F.concat(t["header"], t["text"], F.lit(end))), "").alias("text"),
        F.aggregate("lines", start, add_span, lambda done: done["spans"]).alias("loss_spans"),
    )


def rotated_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored conversation rendered from each participant's point of view."""
    return rotated(read_table(spark, tables_dir, "conversations"))
