"""Training dialogues from conversations of several speakers, one for each point of view.

For every participant the conversation is rendered anew: that speaker is the
assistant, all others are users under their own names, and system turns stay as
they are.  Only what the assistant says is to be learned, which the spans say.

Marks such as ``<|end|>`` structure a dialogue.  Where a text or a speaker's name holds the like, it gets a
backslash (``<\\|end|\\>``), so nobody can write a turn in another's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.llm.texts import column

SYSTEM = "system"
UNKNOWN = "unknown"


def _plain(text: Column) -> Column:
    """The text without anything that reads as a mark."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def rotate_perspectives(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation and participant, with the whole conversation however long it is.

    Returns conv_id, participant, n_turns, n_own_turns, text, and ``learned``: the
    (start, end) of what the participant says, in characters of the text, its end mark included.
    Every speaker but the system is a participant.  Exact repeats of a
    numbered turn count once; different texts under one number follow each other by speaker and text.  A null
    speaker is called "unknown", a null text is empty.  Turns without a number come first, and equal ones all
    stay.  A turn without a conversation id belongs to none and is a dialogue by itself.
    """
    given = conversations.select(
        column(conv_id).alias("conv_id"), column(turn).alias("turn"),
        _plain(F.coalesce(column(role).cast("string"), F.lit(UNKNOWN))).alias("speaker"),
        _plain(F.coalesce(column(text).cast("string"), F.lit(""))).alias("said"),
    )
    copies = F.when(F.col("turn").isNull(), F.col("count")).otherwise(1)
    turns = given.groupBy("conv_id", "turn", "speaker", "said").count().select(
        "conv_id", "turn", "speaker", "said", F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    ).withColumn("alone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "speaker", "said", "copy")))
    people = turns.where(F.col("speaker") != SYSTEM).select(
        F.col("conv_id").alias("of"), F.col("alone").alias("of_alone"), F.col("speaker").alias("participant")
    ).distinct()
    own = F.col("speaker") == F.col("participant")
    name = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(own, "assistant").otherwise(
        F.concat(F.lit("user name="), F.col("speaker"))
    )
    head, body = F.concat(F.lit("<|"), name, F.lit("|>\n")), F.concat("said", F.lit("<|end|>\n"))
    dialogue = Window.partitionBy("conv_id", "alone", "participant").orderBy("turn", "speaker", "said", "copy")
    rendered = (
        turns.join(people, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("alone").eqNullSafe(F.col("of_alone")))
        .select("conv_id", "alone", "participant", "copy", "turn", "speaker", "said", own.alias("own"),
                F.length(head).alias("skip"), F.concat(head, body).alias("shown"))
        .withColumn("end", F.sum(F.length("shown")).over(dialogue))
    )
    start = F.col("end") - F.length("shown") + F.col("skip")
    pieces = F.array_sort(F.collect_list(F.struct("end", "shown")))
    # The line break after an end mark is not learned.
    learned = F.array_sort(F.collect_list(F.when(F.col("own"), F.struct(start.alias("start"), (F.col("end") - 1).alias("end")))))
    return rendered.groupBy("conv_id", "alone", "participant").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.count_if("own").alias("n_own_turns"),
        F.array_join(F.transform(pieces, lambda p: p.shown), "").alias("text"),
        learned.alias("learned"),
    ).drop("alone")


def dialogue_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
