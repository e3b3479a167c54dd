"""Format chosen/rejected conversation pairs for preference training, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, separator, text and closing. Defaults to the ChatML format."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def write_preference_examples(
    spark: SparkSession, chosen_path: str, rejected_path: str, output_path: str
) -> None:
    """Read chosen and rejected conversation turns and write one training example per usable pair."""
    examples_df = format_preferences(
        spark.read.parquet(chosen_path), spark.read.parquet(rejected_path)
    )
    examples_df.where(F.col("usable")).drop("usable").write.parquet(output_path)


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Build one example per ``conv_id`` from two tables of turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    The common prefix of both sides (``n_prompt_turns`` turns) is rendered once as ``prompt``. The remaining turns
    become the ``chosen`` and ``rejected`` completions. ``chosen_mask`` and ``rejected_mask`` are their loss masks:
    character spans with a zero-based ``start`` and an exclusive ``end`` that cover the text and closing of each turn
    of the trained role. A pair is ``usable`` if both masks are non-empty, so a pair with identical sides or a missing
    side is returned with ``usable`` set to false.

    Turns are compared by position, role and text; turn numbers only determine the order. A null role or text is treated
    as an empty string. Duplicate rows count once, ties on turn number are broken by role and text, and null turn
    numbers sort last. Rows with a null ``conv_id`` are dropped. Other columns are ignored, text is never truncated, and
    empty input produces no rows.

    The turns are shuffled once, after map-side deduplication. Each group holds only the distinct turns of one pair and
    produces one output row.
    """
    columns = [
        "conv_id",
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    ]
    turns_df = (
        chosen_df.select(*columns, F.lit("chosen").alias("side"))
        .unionByName(rejected_df.select(*columns, F.lit("rejected").alias("side")))
        .where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.collect_set(F.struct("side", "turn", "role", "text")).alias("turns"))
        .select("conv_id", F.inline("turns"))
    )

    side_window = Window.partitionBy("conv_id", "side").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    matching_turn_window = Window.partitionBy("conv_id", "place", "role", "text")
    first_mismatch = F.min(F.when(F.col("sides") == 1, F.col("place"))).over(
        Window.partitionBy("conv_id")
    )
    segmented_df = (
        turns_df.withColumn("place", F.row_number().over(side_window))
        .withColumn("sides", F.count("*").over(matching_turn_window))
        .withColumn(
            "part",
            F.when(F.col("place") >= first_mismatch, F.col("side")).otherwise("prompt"),
        )
        .where((F.col("part") != "prompt") | (F.col("side") == "chosen"))
    )

    body = F.concat("text", F.lit(template.closing))
    rendered_df = (
        segmented_df.withColumn(
            "rendered",
            F.concat(F.lit(template.opening), "role", F.lit(template.separator), body),
        )
        .withColumn(
            "end",
            F.sum(F.length("rendered")).over(
                Window.partitionBy("conv_id", "part").orderBy("place")
            ),
        )
        .withColumn("start", F.col("end") - F.length(body))
    )

    def concat_turns(part: str) -> Column:
        rendered_turns = F.collect_list(
            F.when(F.col("part") == part, F.struct("place", "rendered"))
        )
        return F.array_join(F.sort_array(rendered_turns)["rendered"], "")

    def build_loss_mask(part: str) -> Column:
        is_trained_turn = (F.col("part") == part) & (
            F.col("role") == template.trained_role
        )
        return F.sort_array(
            F.collect_list(F.when(is_trained_turn, F.struct("start", "end")))
        )

    return (
        rendered_df.groupBy("conv_id")
        .agg(
            F.count_if(F.col("part") == "prompt").alias("n_prompt_turns"),
            concat_turns("prompt").alias("prompt"),
            concat_turns("chosen").alias("chosen"),
            concat_turns("rejected").alias("rejected"),
            build_loss_mask("chosen").alias("chosen_mask"),
            build_loss_mask("rejected").alias("rejected_mask"),
        )
        .withColumn(
            "usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
        )
    )
