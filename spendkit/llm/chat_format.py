"""Render dialogues for training, once from the view of every participant.

A dialogue with several speakers yields one example per speaker: that speaker's
turns become the assistant's, everyone else speaks as a named user, and only
the assistant's words are trained on.  System turns instruct all of them and
are nobody's view.

Long dialogues come in segments of ``SEGMENT_TURNS`` turn numbers, so no row
grows with the length of a dialogue; the texts of one view, joined by segment,
are the whole dialogue.

Defined cases: null texts are empty turns; a null or empty role speaks as
``unknown``; turns without a number come first; equal turn numbers are ordered
by role and text; exactly repeated rows are rendered once; markers inside a
text are broken up, so that no turn can pose as another; a dialogue with system
turns only has no participant and no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_TURNS = 64
SYSTEM = "system"
BEGIN, END = "<|im_start|>", "<|im_end|>"


def perspectives(turns: DataFrame) -> DataFrame:
    """One row per conv_id, speaker and segment: text, n_turns and trained_spans.

    ``trained_spans`` are [begin, end) in characters of ``text``: the words of
    the speaker and the mark that ends the turn.
    """
    safe = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|", "< |")
    role = F.when(F.coalesce("role", F.lit("")) == "", "unknown").otherwise(safe(F.col("role")))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    said = turns.select("conv_id", number.alias("turn"), role.alias("role"), safe(F.col("text")).alias("text")).distinct()
    speakers = said.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()

    mine = F.col("role") == F.col("speaker")
    name = F.when(F.col("role") == SYSTEM, SYSTEM).when(mine, "assistant").otherwise(F.concat(F.lit("user name="), "role"))
    part = F.struct(
        "turn", "role", "text", F.concat(F.lit(BEGIN), name, F.lit("\n")).alias("head"), mine.alias("mine")
    )
    segments = (
        said.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .groupBy("conv_id", "speaker", F.floor(F.greatest("turn", F.lit(0)) / SEGMENT_TURNS).alias("segment"))
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), "")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def advance(state, p):
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["text"]) + len(END)
        spans = F.when(p["mine"], F.concat(state["spans"], F.array(F.struct(begin.alias("begin"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    spans = F.aggregate("parts", nothing, advance, lambda state: state["spans"])
    return segments.select("conv_id", "speaker", "segment", F.size("parts").alias("n_turns"), text.alias("text"), spans.alias("trained_spans"))


def chat_format_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's view, with the spans to train on."""
    return perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
