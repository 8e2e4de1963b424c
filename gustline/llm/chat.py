"""Convert logged conversations into training text.

Many loggers store a full snapshot of the conversation after every reply. Training on all snapshots
would duplicate the early turns, so conversations that are a prefix of another are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.tables import sanitize_text
from gustline.operators.dedupe import first_per_key
from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize

UNKNOWN_ROLE = "unknown"
# Turn numbers per window partition, so that no task has to hold all of a very long conversation.
_TURNS_PER_BLOCK = 256
_MAX_TURN = 2**63 - 1
_MESSAGE_KEY = ["conv_id", "turn", "digest"]
_HASH_COLUMNS = ("hash_1", "hash_2")
_PREFIX_KEY = ["position", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `separator`, text, `closing`, `gap`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    learned_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in a message by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render maximal conversations as `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    A conversation is dropped if it is a prefix of a longer one; among exact duplicates, the
    smallest `conv_id` is kept. Each conversation produces one row, unless it has more than
    `turns_per_part` turns and is split into parts that concatenate to the full text. `loss_spans`
    are the code point ranges of the `learned_role` messages, including their closing markers.

    Turns are ordered by `turn`, nulls last, with ties broken by a digest of role and text. Rows
    are deduplicated, null text is treated as empty, a null role becomes "unknown", and rows with a
    null `conv_id` are dropped.
    """
    messages_df = _prepare_messages(turns_df)
    numbered_df = number_turns(messages_df)
    maximal_df = skew_safe_join(
        numbered_df,
        find_maximal_conversations(numbered_df).select("conv_id"),
        ["conv_id"],
        "semi",
    )
    # Text is not shuffled until here. A rank limit drops duplicates map-side, before the shuffle.
    deduped_df = first_per_key(messages_df, _MESSAGE_KEY, ["role"])
    positioned_df = deduped_df.join(
        maximal_df.select(*_MESSAGE_KEY, "position"), _MESSAGE_KEY
    )
    return render_turns(positioned_df, template, turns_per_part)


def number_turns(messages_df: DataFrame) -> DataFrame:
    """Return each message's 1-based `position` and a 128-bit hash of the prefix ending there."""
    distinct_df = (
        messages_df.select(*_MESSAGE_KEY)
        .distinct()
        .withColumn("block", F.expr(f"turn div {_TURNS_PER_BLOCK}"))
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("turn", "digest")
    ranked_df = materialize(
        distinct_df.withColumn("place", F.row_number().over(block_window))
    )
    position = F.col("before") + F.col("place")
    # Each turn's hash includes its position, so the XOR of the hashes is still order-sensitive.
    turn_hashes = {
        f"own_{name}": F.xxhash64(F.lit(name), position, "digest")
        for name in _HASH_COLUMNS
    }
    hashed_df = _with_preceding_block_totals(
        ranked_df, before=(F.sum, F.lit(1))
    ).withColumns({"position": position, **turn_hashes})
    with_totals_df = _with_preceding_block_totals(
        hashed_df, **{name: (F.bit_xor, F.col(f"own_{name}")) for name in _HASH_COLUMNS}
    )
    prefix_hashes = [
        F.bit_xor(f"own_{name}").over(block_window).bitwiseXOR(F.col(name)).alias(name)
        for name in _HASH_COLUMNS
    ]
    return materialize(with_totals_df.select(*_MESSAGE_KEY, "position", *prefix_hashes))


def find_maximal_conversations(numbered_df: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_turns` of deduplicated conversations that no other one extends."""
    last_turns_df = numbered_df.groupBy("conv_id").agg(
        F.max(F.struct(*_PREFIX_KEY)).alias("last")
    )
    deduped_df = last_turns_df.groupBy(
        *(F.col("last")[name].alias(name) for name in _PREFIX_KEY)
    ).agg(F.min("conv_id").alias("conv_id"))
    lengths_df = last_turns_df.select(
        "conv_id", F.col("last.position").alias("n_turns")
    )
    proper_prefixes_df = (
        skew_safe_join(
            numbered_df.select("conv_id", *_PREFIX_KEY), lengths_df, ["conv_id"]
        )
        .filter("position < n_turns")
        .select(*_PREFIX_KEY)
        .distinct()
    )
    maximal_df = deduped_df.join(proper_prefixes_df, _PREFIX_KEY, "anti")
    return maximal_df.select("conv_id", F.col("position").alias("n_turns"))


def render_turns(
    numbered_df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Apply `template` to numbered turns. See `format_chats` for the output format."""
    role = template.defuse(F.col("role"))
    text = template.defuse(F.col("text"))
    header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    rendered_df = numbered_df.select(
        "conv_id",
        F.expr(f"(position - 1) div {int(turns_per_part)}").alias("part"),
        "position",
        (F.col("role") == template.learned_role).alias("learned"),
        F.length(header).alias("head"),
        F.concat(header, text, F.lit(template.closing + template.gap)).alias("piece"),
    )
    end = F.sum(F.length("piece")).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = F.struct(
        (end - F.length("piece") + F.col("head")).alias("start"),
        (end - len(template.gap)).alias("end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"]
    return (
        rendered_df.withColumn("span", F.when(F.col("learned"), span))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns, "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def _prepare_messages(turns_df: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    valid_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        role.alias("role"),
        sanitize_text(),
    )
    content = F.concat_ws(":", F.length("role"), "role", "text")
    return valid_df.withColumn(
        "digest", F.substring(F.unhex(F.sha2(content, 256)), 1, 16)
    )


def _with_preceding_block_totals(rows: DataFrame, **aggregations: tuple) -> DataFrame:
    """Add a column per `name=(agg_fn, value)`, aggregated over the conversation's prior blocks."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = rows.groupBy("conv_id", "block").agg(
        *(
            F.coalesce(agg_fn(agg_fn(value)).over(preceding_window), F.lit(0)).alias(
                name
            )
            for name, (agg_fn, value) in aggregations.items()
        )
    )
    return rows.join(totals_df, ["conv_id", "block"])
