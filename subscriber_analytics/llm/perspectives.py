"""Multi-party dialogues rendered once from every participant's point of view.

For each participant of a conversation, that speaker's turns become the assistant's, all
other speakers become named users, and only the assistant's words count in the loss. Turns
stay separate rows: a dialogue of any length is spread over many tasks, and joining the
``segment`` values of one ``perspective`` in ``turn`` order gives the whole prompt.

System turns set the scene in every perspective and are nobody's perspective. A NULL or blank
speaker is rendered as the user ``unknown`` and gets no perspective of its own; a conversation
without any participant gives no rows. A NULL text is empty. Repeated turns stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _speaker(role: str) -> Column:
    """The trimmed speaker name; markers and line breaks cannot enter a header."""
    name = F.trim(F.regexp_replace(F.col(role), r"[\s<>|]+", " "))
    return F.when(name == "", None).otherwise(name)


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text",
                        system_role: str = "system") -> DataFrame:
    """One row per turn and participant of its conversation.

    ``segment`` is the rendered turn, ``trained`` says whether it belongs to the assistant,
    and the loss covers ``mask_length`` characters of the segment from ``mask_start`` (the
    spoken text and its end marker; 0 long for everyone else).
    """
    said = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        _speaker(role_col).alias("speaker"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("content"))
    cast = (said.where(F.col("speaker").isNotNull() & (F.lower("speaker") != system_role))
            .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct())
    seen = said.join(cast, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    trained = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    header = (F.when(F.lower("speaker") == system_role, F.lit(f"{START}system\n"))
              .when(trained, F.lit(f"{START}assistant\n"))
              .otherwise(F.concat(F.lit(f"{START}user name="),
                                  F.coalesce("speaker", F.lit("unknown")), F.lit("\n"))))
    # A marker written inside a text must not end the turn early.
    content = F.replace(F.replace("content", F.lit(START), F.lit("<im_start>")),
                        F.lit(END), F.lit("<im_end>"))
    return (seen.withColumns({"trained": trained, "_header": header, "_content": content})
            .select("conv_id", "perspective", "turn", "speaker", "trained",
                    F.concat("_header", "_content", F.lit(f"{END}\n")).alias("segment"),
                    F.when(F.col("trained"), F.length("_header")).otherwise(0).alias("mask_start"),
                    F.when(F.col("trained"), F.length("_content") + len(END)).otherwise(0)
                    .alias("mask_length")))
