"""Render dialogues once from each participant's point of view.

The speaker whose turn it is to learn becomes the assistant, all others are users with their
names, and the mask covers what the assistant says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..session import materialize
from .arrays import let, running

#: Turns of a dialogue in one rendered part.
PART_TURNS = 64
#: The speaker whose text sets the scene and is never learnt.
SYSTEM = "system"


def _clean(text: Column) -> Column:
    """Text that cannot open or close a turn itself."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training texts.

    Returns one row per dialogue, ``perspective`` (each speaker but the system) and ``part``:
    the rendered ``text`` and ``mask``, the places in it to learn from as ``start`` and ``end``
    in code points, the end excluded. A dialogue of more than ``part_turns`` turns is rendered
    in numbered parts, so no task holds a whole dialogue of unbounded length; joined in order
    they are the dialogue.

    Turns are ordered by ``turn`` (nulls first), then role and text. Exact repeats of a row
    count once. A turn with a null or blank role is spoken by the user ``unknown``, who has no
    perspective of their own; white space in a name, line breaks too, becomes a space. A null text is an
    empty turn. Rows with a null ``conv_id`` form
    one dialogue. A dialogue in which only the system or unknown speakers appear gives no row."""
    named = turns.select("conv_id", "turn", F.trim(F.regexp_replace(_clean(F.col("role")), r"\s+", " ")).alias("role"), _clean(F.col("text")).alias("text")).distinct()
    placed = with_position(named, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "place", "long")
    placed = materialize(placed)
    first = placed.groupBy(F.col("conv_id").alias("_first_of")).agg(F.min("place").alias("first"))
    speakers = placed.filter(~F.col("role").isin("", SYSTEM)).select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective")).distinct()
    heard = speakers.join(first, F.col("_conv").eqNullSafe(F.col("_first_of"))).drop("_first_of")

    own = F.col("role") == F.col("perspective")
    head = (F.when(own, "<|im_start|>assistant\n").when(F.col("role") == SYSTEM, "<|im_start|>system\n")
            .otherwise(F.concat(F.lit("<|im_start|>user name="), F.when(F.col("role") == "", "unknown").otherwise(F.col("role")), F.lit("\n"))))
    place = F.col("place") - F.col("first")
    lines = placed.join(heard, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "perspective", F.floor(place / part_turns).alias("part"),
        F.struct(place.alias("place"), head.alias("head"), F.concat("text", F.lit("<|im_end|>\n")).alias("body"), own.alias("own")).alias("line"))
    parts = lines.groupBy("conv_id", "perspective", "part").agg(F.array_sort(F.collect_list("line")).alias("lines"))

    ends = running(F.transform("lines", lambda x: F.length(x["head"]) + F.length(x["body"])), lambda a, b: a + b)
    # The end mark of a turn is learnt too, its line end is not.
    mask = let(ends, lambda e: F.filter(F.transform("lines", lambda x, i: F.when(
        x["own"], F.struct((e[i] - F.length(x["body"])).alias("start"), (e[i] - 1).alias("end")))), F.isnotnull))
    return parts.select("conv_id", "perspective", "part",
                        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"])), "").alias("text"), mask.alias("mask"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``conversations`` table from every participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
