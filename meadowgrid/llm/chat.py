r"""Format conversations as training windows that fit a token budget, using only built-in Spark functions.

A turn is rendered as ``<turn>ROLE<says>TEXT</turn>`` followed by a newline. In roles and texts, backslashes
are doubled and each of the three markers gets a backslash after its ``<``, so text cannot inject a turn.

Prefix sums give each turn its position and its token and character offsets. Each conversation is then
split into sections with a fixed number of turns, each with copies of the system turn and the most recent
preceding turns, and windows are chosen within each section. Single-section conversations, the vast majority,
are shuffled once. Longer ones are distributed across the cluster and never collected whole in one task.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from meadowgrid.llm.rows import with_prefix_sums
from meadowgrid.operators.skew import join_lookup, shuffle_partitions
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import materialize, write_intermediate

TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"
# Per-turn overhead: the three markers and the role.
_TEMPLATE_TOKENS = 4


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on the conversation history repeated in it.

    A window boundary is forced every ``section_turns`` turns, which bounds the data a task collects.
    """

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 256

    def __post_init__(self) -> None:
        require_int_in_range("tokens", self.tokens, 1)
        require_int_in_range("history_tokens", self.history_tokens, 0)
        require_int_in_range("history_turns", self.history_turns, 0)
        require_int_in_range("section_turns", self.section_turns, 2)


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers in the text."""
    return regexp_replace(text, r"\\|<(?=/?turn>|says>)", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"\\(.)", "$1")


def estimate_token_count(text: Column) -> Column:
    """Estimate tokens without a vocabulary. A token is up to four letters or one other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window contains the system turn, if the conversation starts with one, then as much history as the
    budget allows, then as many new turns as fit. Every turn is new in exactly one window.
    ``text_tokens`` is the token count of a row's text and defaults to ``estimate_token_count``. Output columns:

    - ``conv_id`` and ``first_turn``, the position of the first new turn, identify the window.
    - ``text`` is the formatted window, and ``repeated_turns`` counts its turns that are not new.
    - ``loss_spans`` lists the zero-based ``start`` and the ``length``, in code points, of each new assistant text.
    - ``n_tokens`` is the token count. It exceeds the budget, flagged by ``over_budget``, only if the system
      turn plus a single new turn does. Turns are never truncated or dropped.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are separate
    turns, a null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    return reduce(
        DataFrame.union, format_conversations_by_size(turns, budget, text_tokens)
    )


def format_conversations_by_size(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
) -> list[DataFrame]:
    """Return the ``format_conversations`` output separately for short conversations and, if any, long ones.

    The first DataFrame is still partitioned by ``conv_id``, so grouping it by conversation needs no shuffle.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokens = (
        estimate_token_count(text)
        if text_tokens is None
        else greatest(text_tokens, lit(0))
    )
    role = coalesce(col("role").cast("string"), lit(""))
    normalized = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        (tokens + _TEMPLATE_TOKENS).alias("tokens"),
    )
    head = concat(lit(TURN_START), escape(col("role")), lit(TEXT_START))
    escaped = normalized.withColumns(
        {"key": struct("conv_id"), "head": head, "body": escape(col("text"))}
    ).drop("text")
    long_keys = write_intermediate(
        escaped.groupBy("key")
        .count()
        .filter(col("count") > budget.section_turns)
        .select("key")
    )
    if long_keys.rows.isEmpty():
        parts = [_add_offsets_with_window(escaped)]
    else:
        short_conversations = join_lookup(
            escaped, long_keys, ["key"], ["turn", "body"], "left_anti"
        )
        long_conversations = join_lookup(
            escaped, long_keys, ["key"], ["turn", "body"], "left_semi"
        )
        parts = [
            _add_offsets_with_window(short_conversations),
            _add_offsets_distributed(long_conversations),
        ]
    return [
        _render_windows(_choose_windows(_build_sections(part, budget), budget), budget)
        for part in parts
    ]


def parse_new_turns() -> Column:
    """Parse the ``role`` and ``text`` of each new turn from a window's formatted text."""
    raw_turns = split("text", TURN_END)
    new_turns = F.slice(
        raw_turns,
        col("repeated_turns") + 1,
        F.size(raw_turns) - 1 - col("repeated_turns"),
    )

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return transform(new_turns, parse_turn)


def extract_loss_text() -> Column:
    """Concatenate the unescaped text of a window's loss spans, with no separator."""
    spans = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    return array_join(spans, "")


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), unescape(col("body")), col("tokens")]


def _running_sum_inputs() -> dict[str, Column]:
    """Map each offset column to the expression summed over the preceding turns."""
    chars = length("head") + length("body") + len(TURN_END)
    return {"position": lit(1), "tokens_before": col("tokens"), "chars_before": chars}


def _add_offsets_with_window(turns: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("conv_id").orderBy(*_turn_order())
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        name: zeroifnull(F.sum(expr).over(preceding_rows))
        for name, expr in _running_sum_inputs().items()
    }
    return turns.withColumns(sums | {"position_total": count("*").over(all_rows)})


def _add_offsets_distributed(turns: DataFrame) -> DataFrame:
    """Compute prefix sums using range partitions as blocks. A unique row id lets duplicate rows span partitions."""
    numbered = materialize(turns.withColumn("serial", monotonically_increasing_id()))
    partitioned = numbered.repartitionByRange(
        shuffle_partitions(turns), "conv_id", *_turn_order(), "serial"
    )
    with_blocks = materialize(partitioned.withColumn("range", spark_partition_id()))
    return with_prefix_sums(
        with_blocks, ["conv_id"], col("range"), _turn_order(), _running_sum_inputs()
    )


def _build_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect each section's ``system`` turn, if any, and its ``turns``, of which the first ``borrowed`` are history."""
    size = budget.section_turns
    is_system = "position = 0 AND role = 'system'"
    context_end = f"if({is_system}, position_total - 1, least(position + {budget.history_turns}, position_total - 1))"
    turn = "struct(position, tokens_before, tokens, chars_before, role = 'assistant' AS is_target, head, body)"
    return (
        turns.selectExpr(
            "*",
            f"explode(sequence(position div {size}, {context_end} div {size})) AS section",
        )
        .groupBy("conv_id", "section")
        .agg(
            F.expr(f"collect_list({turn}) FILTER (WHERE {is_system}) AS system"),
            F.expr(f"sum(if({is_system}, tokens, 0)) AS system_tokens"),
            F.expr(
                f"sort_array(collect_list({turn}) FILTER (WHERE NOT ({is_system}))) AS turns"
            ),
            F.expr(
                f"int(count_if(position < section * {size} AND NOT ({is_system}))) AS borrowed"
            ),
        )
    )


def _choose_windows(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window with its ``turns``, of which the first ``history`` are repeated context."""

    def token_offset(index: Column) -> Column:
        return get("turns", index)["tokens_before"]

    def fits_budget(first: Column, last: Column) -> Column:
        return (
            col("system_tokens")
            + token_offset(last)
            + get("turns", last)["tokens"]
            - token_offset(first)
            <= budget.tokens
        )

    def start_window(index: Column) -> Column:
        valid_starts = F.filter(
            sequence(greatest(index - budget.history_turns, lit(0)), index),
            lambda first: (
                token_offset(index) - token_offset(first) <= budget.history_tokens
            )
            & fits_budget(first, index),
        )
        return struct(coalesce(array_min(valid_starts), index), index).cast(
            "struct<shown: int, new: int>"
        )

    def add_turn(window_starts: Column, index: Column) -> Column:
        current = element_at(window_starts, -1)
        is_full = (index > current["new"]) & ~fits_budget(current["shown"], index)
        return when(
            is_full, array_append(window_starts, start_window(index))
        ).otherwise(window_starts)

    def slice_window(start: Column, window_index: Column) -> Column:
        stop = coalesce(get("openings", window_index + 1)["new"], F.size("turns"))
        window_turns = F.slice("turns", start["shown"] + 1, stop - start["shown"])
        return struct(
            window_turns.alias("turns"),
            (start["new"] - start["shown"]).alias("history"),
        )

    indexes = transform("turns", lambda _, index: index)
    with_starts = sections.withColumn(
        "openings", aggregate(indexes, array(start_window(col("borrowed"))), add_turn)
    )
    windows = with_starts.select(
        "conv_id",
        "section",
        "system",
        "system_tokens",
        posexplode_outer(transform("openings", slice_window)),
    )
    return windows.selectExpr(
        "conv_id",
        "system",
        "system_tokens",
        "section = 0 AND pos = 0 AS is_first",
        "col.*",
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    def render_turns(column: str) -> Column:
        return array_join(
            transform(
                column, lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
            ),
            "",
        )

    def to_loss_span(turn: Column) -> Column:
        start = col("shift") + turn["chars_before"] + length(turn["head"])
        return struct(
            start.cast("int").alias("start"), length(turn["body"]).alias("length")
        )

    is_first = col("is_first")
    history = col("history")
    targets = F.filter(
        "turns", lambda turn, index: turn["is_target"] & (index >= history)
    )
    with_sizes = windows.withColumns(
        {
            "shift": length(render_turns("system")) - get("turns", 0)["chars_before"],
            "n_tokens": aggregate(
                "turns", "system_tokens", lambda total, turn: total + turn["tokens"]
            ),
        }
    )
    return with_sizes.select(
        "conv_id",
        when(is_first, 0)
        .otherwise(get("turns", history)["position"])
        .alias("first_turn"),
        concat(render_turns("system"), render_turns("turns")).alias("text"),
        when(is_first, 0).otherwise(F.size("system") + history).alias("repeated_turns"),
        transform(targets, to_loss_span).alias("loss_spans"),
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
    )
