"""Convert chat service event logs into training text with a loss mask.

A log has the columns of ``EVENT_SCHEMA``. An event's ``kind`` determines its effect on a message:

- ``message``, ``edit`` and ``regenerate`` reset the text, discarding any earlier content;
- ``delta`` appends a streamed chunk;
- ``delete`` removes the message until a later event resets it.

Logs are partitioned by conversation, ordered by ``seq``, reduced to their final messages and
rendered, using only built-in expressions and one shuffle. A conversation too long for one task
is reduced per message, sorted across tasks and output in several parts.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from chandlery.functions.sql import alias_exprs, is_in, text_literal
from chandlery.operators.ordered import Ordering, apply_by_group_size
from chandlery.workspace import stage

EVENT_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"
KINDS = ("message", "edit", "regenerate", "delta", "delete")

LONG_CONVERSATION_EVENTS = 10_000


def escape_control_tokens(text: str) -> str:
    r"""Build SQL to escape text so that it cannot contain a control token.

    ``<|`` becomes ``<\|``, which becomes ``<\\|``, and so on. Nothing else changes.
    """
    return rf"regexp_replace({text}, r'<(\\*+\|)', r'<\\$1')"


def unescape_control_tokens(text: str) -> str:
    """Build SQL to reverse ``escape_control_tokens``."""
    return rf"regexp_replace({text}, r'<\\(\\*+\|)', r'<$1')"


def extract_loss_text(text: str, spans: str) -> str:
    """Build SQL to extract, unescape and concatenate the loss spans of a rendered text."""
    span_text = unescape_control_tokens(f"substr({text}, span.start + 1, span.length)")
    return f"array_join(transform({spans}, span -> {span_text}), '')"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``start``, URL-encoded role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = {self.start, self.end}
        if len(tokens) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", token) for token in tokens
        ):
            raise ValueError(
                "The two control strings must differ, and look like <|name|>"
            )

    def parsed_turns(self, text: str) -> str:
        """Build SQL to parse rendered text back into an array of ``role`` and ``text`` structs."""
        delimiter = text_literal(re.escape(self.end) + r"\n")
        role = rf"url_decode(substr(substring_index(turn, '\n', 1), {len(self.start) + 1}))"
        content = unescape_control_tokens(r"substr(turn, instr(turn, '\n') + 1)")
        turns = f"array_remove(split({text}, {delimiter}), '')"
        return f"transform({turns}, turn -> struct({role} AS role, {content} AS text))"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id``, ``turn``, ``role``, ``text``) to a message event."""
    return turns.selectExpr(
        "conv_id",
        "turn AS seq",
        "monotonically_increasing_id() AS message_id",
        "'message' AS kind",
        "role",
        "text",
    )


def _reduce_message_events(events: DataFrame, **extra_keys: str) -> DataFrame:
    """Reduce each message's events to one equivalent event. The output can be reduced again."""
    last_reset = "max(struct(seq, kind, text)) FILTER (WHERE kind != 'delta')"
    deltas = "sort_array(collect_set(struct(seq, text)) FILTER (WHERE kind = 'delta'))"
    active_deltas = (
        "filter(deltas, delta -> restart.seq IS NULL OR delta.seq >= restart.seq)"
    )
    return (
        events.groupBy("conv_id", "message_id", *alias_exprs(**extra_keys))
        .agg(
            *alias_exprs(
                opened="min(opened)",
                seq="max(seq)",
                speaker="max(struct(seq, role)) FILTER (WHERE role IS NOT NULL)",
                restart=last_reset,
                deltas=deltas,
            )
        )
        .selectExpr(
            "conv_id",
            "message_id",
            "opened",
            "seq",
            "speaker.role",
            "coalesce(restart.kind, 'delta') AS kind",
            f"concat_ws('', restart.text, {active_deltas}.text) AS text",
        )
    )


def _messages_to_turns(messages: DataFrame) -> DataFrame:
    return messages.filter("kind != 'delete'").selectExpr(
        "conv_id", "opened AS seq", "coalesce(role, '') AS role", "text", "message_id"
    )


def _chunk_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split sorted turns into parts by row count, so ties or gaps in ``seq`` cannot cause skew.

    The result is materialized so that part assignments stay stable if a later task is retried.
    """
    sorted_turns = turns.orderBy("conv_id", "seq", "role", "text", "message_id")
    part_expr = f"monotonically_increasing_id() div {turns_per_part} AS part"
    return stage(sorted_turns.selectExpr("*", part_expr), "conversation-parts")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    suffix = text_literal(template.end + "\n")
    window_spec = (
        "PARTITION BY conv_id, part ORDER BY seq, role, text ROWS UNBOUNDED PRECEDING"
    )
    span = f"struct(int(reached - length(body || {suffix})) AS start, length(body) AS length)"
    turn = f"struct(reached, head || body || {suffix} AS text)"
    is_trained_role = is_in("role", template.trained_roles)
    return (
        turns.selectExpr(
            "*",
            rf"{text_literal(template.start)} || url_encode(role) || '\n' AS head",
            f"{escape_control_tokens('text')} AS body",
        )
        .selectExpr(
            "*",
            f"sum(length(head || body || {suffix})) OVER ({window_spec}) AS reached",
        )
        .groupBy("conv_id", "part")
        .agg(
            *alias_exprs(
                text=f"array_join(sort_array(collect_list({turn})).text, '')",
                loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE {is_trained_role}))",
            )
        )
    )


def _reconstruct(
    template: ChatTemplate, turns_per_part: int, events: DataFrame, order: Ordering
) -> DataFrame:
    if order.block is None:
        turns = _messages_to_turns(
            _reduce_message_events(events.repartition("conv_id"))
        ).selectExpr("*", "0L AS part")
    else:
        turns = _chunk_turns(
            _messages_to_turns(
                _reduce_message_events(
                    _reduce_message_events(events, block=order.block)
                )
            ),
            turns_per_part,
        )
    return _render(turns, template)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    long_conversation_events: int = LONG_CONVERSATION_EVENTS,
) -> DataFrame:
    """Render each conversation as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    A span gives the zero-based ``start`` and ``length``, in code points, of a trained role's text.
    A conversation has one part unless it exceeds ``long_conversation_events`` events. In that case
    each part has at most a hundredth that many turns, and concatenating the parts in ascending
    order gives the full text. Part boundaries may differ between runs.

    Messages are ordered by their first event, with ties broken by role and text. Duplicate events
    count once, and a delta with the same ``seq`` as a reset is applied after it. A null ``seq``
    sorts first, a null kind defaults to ``message``, and unknown kinds are ignored. Null text is
    treated as empty. A message takes its latest non-null role, or an empty one. Null ids are
    grouped like any other id. Conversations with no remaining messages are omitted. Extra columns
    are ignored.
    """
    normalized_events = events.selectExpr(
        "conv_id",
        "message_id",
        "bigint(seq) AS opened",
        "bigint(seq) AS seq",
        "string(role) AS role",
        "coalesce(string(kind), 'message') AS kind",
        "coalesce(string(text), '') AS text",
    ).filter(is_in("kind", KINDS))
    reconstruct = partial(
        _reconstruct, template, max(1, long_conversation_events // 100)
    )
    return apply_by_group_size(
        normalized_events, ("conv_id",), "seq", reconstruct, long_conversation_events
    )
