"""Format conversations into bounded-length training windows with a loss mask.

Each turn is rendered as `<turn>role<text>content</turn>` followed by a newline. If a role or text
contains one of these three markers, with any number of backslashes after its `<`, it is escaped
with one more backslash. This prevents marker injection and is reversed by removing one backslash.

Prefix sums give each turn its token offsets within the conversation. Sliding frames, sized to the
token budget and overlapping by the allowed history, cover those offsets. A turn is assigned to the
first frame in which it ends; if it starts before that frame, it gets its own window. This needs no
sequential scan over turns, so one conversation can be distributed across any number of tasks. Only
built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.ranks import integer_divide
from forecourt.llm.tasks import text_or_empty

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:/?turn|text)>)"

# Approximates a token as up to four letters or digits, or one other non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"

# Per-turn token overhead for the markers and the role.
_MARKER_TOKENS = 4

# Prefix sums run in two stages: within sections of this many turn numbers, then across sections.
_TURNS_PER_SECTION = 256


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows of whole turns.

    Each window has `conv_id`, `first_turn` (the index of its first turn not in an earlier window),
    `text`, `n_tokens` and `loss_spans` (the zero-based `start` and `length`, in code points, of
    each new assistant text). It begins with `n_context` repeated turns, which are excluded from the
    loss: the system turn, if the conversation starts with one, and up to `history` tokens of the
    preceding turns. History is capped at a third of the budget left after the system turn. `tokens`
    supplies known token counts; where it is omitted or null, the count is estimated.

    Nothing is truncated. A window is `over_budget` only if a single turn does not fit alongside the
    system turn, or the system turn exceeds three quarters of the budget. A null text or role is
    treated as ''. Rows are ordered by `turn` (nulls last), then role and text; duplicate rows count
    as separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input yields no windows.
    """
    if budget < 4 or history < 0:
        raise ValueError(
            "The budget must be 4 tokens or more, and the history not negative"
        )
    estimate = F.regexp_count(text_or_empty(), F.lit(_TOKEN_PATTERN))
    token_count = (
        estimate
        if tokens is None
        else F.greatest(F.coalesce(tokens, estimate), F.lit(0))
    )
    with_tokens = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (token_count.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    frame_size = F.greatest(budget - F.col("system_tokens"), F.lit(budget // 4))
    with_offsets = _prefix_sums(with_tokens).withColumns(
        {
            "room": frame_size,
            "overlap": F.least(F.lit(history), integer_divide(frame_size, 3)),
        }
    )
    return _render_windows(
        _group_into_windows(with_offsets.withColumn("window", _window_key())), budget
    )


def escape(text: Column) -> Column:
    """Escape anything in `text` that looks like a template marker."""
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a window's text back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, _TEXT, 1), _OPEN, -1)
        text = F.substring_index(turn, _TEXT, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss spans."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute checksums of their content per conversation.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` hashes the `loss_chars` characters in the loss spans. Partial SHA-256 digests
    cannot be merged, so unlike formatting, this requires each conversation to fit in one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, idx: idx >= F.col("n_context")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    targets = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    part = F.struct("first_turn", lines.alias("lines"), targets.alias("targets"))
    conversations = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    transcript = F.flatten("parts.lines")
    loss_text = F.array_join(F.flatten("parts.targets"), "")
    return conversations.select(
        "conv_id",
        F.size(transcript).cast("long").alias("n_turns"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").alias("n_windows"),
    )


def _prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's index (`place`) and its `start` and `end` token offsets.

    Offsets are relative to the end of the system turn.
    """
    keys = ["conv_id", "section"]
    turns = turns.withColumn(
        "section", integer_divide(F.col("turn"), _TURNS_PER_SECTION)
    )
    system_turn = F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))
    sections = turns.groupBy(*keys).agg(
        F.count("*").alias("turns"),
        F.sum("tokens").alias("tokens"),
        F.min(F.struct("turn", "role", system_turn.alias("system")))["system"].alias(
            "system"
        ),
    )
    conversation_spec = Window.partitionBy("conv_id")
    cumulative_spec = conversation_spec.orderBy("section")
    offsets = sections.select(
        F.struct(*keys).alias("key"),
        (F.sum("turns").over(cumulative_spec) - F.col("turns")).alias("turns_before"),
        (F.sum("tokens").over(cumulative_spec) - F.col("tokens")).alias(
            "tokens_before"
        ),
        F.sum("turns").over(conversation_spec).alias("n_turns"),
        F.first("system").over(cumulative_spec).alias("system"),
    )
    section_spec = Window.partitionBy("key").orderBy("turn", "role", "text", "tokens")
    running_total = F.sum("tokens").over(
        section_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    end = F.col("tokens_before") + F.col("running") - system_tokens
    return (
        turns.withColumn("key", F.struct(*keys))
        .withColumns(
            {"number": F.row_number().over(section_spec), "running": running_total}
        )
        .join(offsets, "key")
        .withColumns(
            {
                "place": F.col("turns_before") + F.col("number") - 1,
                "start": end - F.col("tokens"),
                "end": end,
                "system_tokens": system_tokens,
            }
        )
    )


def _window_key() -> Column:
    """Return a turn's window key: `2 * frame`, or `2 * start_frame + 1` if it fits in no frame.

    The system turn ends at offset 0, so it falls in frame 0.
    """
    stride = F.col("room") - F.col("overlap")

    def first_frame_containing(offset: Column) -> Column:
        return integer_divide(
            F.greatest(offset - F.col("overlap") - 1, F.lit(0)), stride
        )

    start = F.col("start")
    frame = first_frame_containing(F.col("end"))
    return (
        F.when(start <= 0, 0)
        .when(start >= frame * stride, 2 * frame)
        .otherwise(2 * first_frame_containing(start + 1) + 1)
    )


def _group_into_windows(turns: DataFrame) -> DataFrame:
    """Collect each window's `new` turns, repeated `earlier` turns and `system` turn."""
    window_key = F.col("window")
    window_spec = Window.partitionBy("key", "window")
    # Replicate turns near the end of a window to the next three window keys as candidate history.
    is_near_end = F.max("end").over(window_spec) - F.col("start") <= F.col("overlap")
    has_next = F.max("place").over(window_spec) < F.col("n_turns") - 1
    lookahead = F.when(is_near_end & has_next & (F.col("start") >= 0), 3).otherwise(0)
    replicated = turns.withColumns(
        {
            "last_window": window_key + lookahead,
            "system": F.when(
                F.col("place") == F.min("place").over(window_spec), F.col("system")
            ),
        }
    ).withColumn("target", F.explode(F.sequence(window_key, "last_window")))

    turn = F.struct("place", "start", "end", "role", "text")
    is_new = F.col("target") == window_key
    windows = replicated.groupBy("conv_id", "target", "room", "overlap").agg(
        F.sort_array(F.collect_list(F.when(is_new, turn))).alias("new"),
        F.sort_array(F.collect_list(F.when(~is_new, turn))).alias("earlier"),
        F.max(F.when(F.col("target") > 0, F.col("system"))).alias("system"),
    )
    first = F.get("new", 0)
    last = F.try_element_at("new", F.lit(-1))
    history_start = F.greatest(
        first["start"] - F.col("overlap"), last["end"] - F.col("room")
    )
    history_turns = F.filter("earlier", lambda turn: turn["start"] >= history_start)
    return windows.filter(F.size("new") > 0).withColumn("earlier", history_turns)


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def build_part(turn: Column, tokens: Column, is_new: bool) -> Column:
        return F.struct(
            F.concat(F.lit(_OPEN), escape(turn["role"]), F.lit(_TEXT)).alias("head"),
            escape(turn["text"]).alias("body"),
            tokens.alias("tokens"),
            ((turn["role"] == "assistant") & F.lit(is_new)).alias("is_target"),
        )

    def accumulate_spans(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        length = F.length(part["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(part["is_target"], F.array_append(state["spans"], span))
        return F.struct(
            (start + length + len(_CLOSE)).alias("at"),
            spans.otherwise(state["spans"]).alias("spans"),
        )

    system = F.array_compact(F.array("system"))
    parts = F.concat(
        F.transform(system, lambda turn: build_part(turn, turn["tokens"], False)),
        F.transform(
            "earlier", lambda turn: build_part(turn, turn["end"] - turn["start"], False)
        ),
        F.transform(
            "new", lambda turn: build_part(turn, turn["end"] - turn["start"], True)
        ),
    )
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    rendered = F.transform(
        "parts", lambda p: F.concat(p["head"], p["body"], F.lit(_CLOSE))
    )
    tokens = F.aggregate("parts.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return windows.withColumn("parts", parts).select(
        "conv_id",
        F.get("new", 0)["place"].alias("first_turn"),
        (F.size("parts") - F.size("new")).alias("n_context"),
        F.array_join(rendered, "").alias("text"),
        F.aggregate("parts", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
        tokens.alias("n_tokens"),
        (tokens > budget).alias("over_budget"),
    )
