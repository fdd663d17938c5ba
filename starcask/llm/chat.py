"""Format conversations for training with any chat template and a matching loss mask.

A template is treated as an opaque function from turns to a string. Turns are rendered
incrementally, and each output is compared with the previous one to locate the new turn and detect
whether the template rewrote earlier turns.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcask.operators.joins import (
    MAX_NARROW_BROADCAST_ROWS,
    broadcast_if_small,
    join_groups,
)
from starcask.operators.ordering import number_within
from starcask.sources.folders import materialize

MAX_TURNS = 64

_BATCH_ROWS = 256
_EXAMPLE_SCHEMA = """
    conv_id long, section long, part long, formatted string, rewritten boolean,
    spans array<struct<
        role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean>>
"""
# Matches a control token's first character. The lookahead allows backslashes from earlier escaping.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*/?s>)|\[(?=\\*/?(?:ROLE|INST)\]))"
_TO_ESCAPE = re.compile(_CONTROL_TOKEN_PATTERN)
_ESCAPED = re.compile(_CONTROL_TOKEN_PATTERN + r"\\")
_MARKED_TURN_PATTERN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def escape_control_tokens(text: str) -> str:
    """Backslash-escape <s>, [ROLE], [INST] and their closing tags. Other text is unchanged."""
    return _TO_ESCAPE.sub(r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Reverse `escape_control_tokens`."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render turns with the default template, escaping any control tokens in roles and text."""
    return "".join(
        f"<s>[ROLE]{escape_control_tokens(role)}[/ROLE]{escape_control_tokens(text)}</s>"
        for role, text in turns
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of `marked_turns` back into turns."""
    return [
        Turn(*map(unescape, turn)) for turn in _MARKED_TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation.

    A conversation of up to ``max_turns`` turns produces one example, regardless of turn numbering.
    Longer ones are split into chunks of that size, rendered by different tasks. A new example also
    starts wherever the template rewrites history; it is flagged as ``rewritten`` and includes the
    earlier turns only as context. Every turn has exactly one span.

    Returns:
        ``conv_id``; ``section`` and ``part``, which order its examples; the ``formatted`` text;
        ``rewritten``; and ``spans``. Each span has the turn's ``role``, ``start`` and ``end``
        (including control tokens), ``text_start`` and ``text_end`` (excluding them), and an
        ``in_loss`` flag for that text. Offsets are in code points, and end offsets are exclusive.
    """

    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, section_rows in groupby(rows, itemgetter(0, 1)):
            turn_iter = (Turn(role, text) for _, _, role, text in section_rows)
            chunks = iter(
                lambda turn_iter=turn_iter: list(islice(turn_iter, max_turns)), []
            )
            examples = (
                example
                for chunk in chunks
                for example in render_with_spans(chunk, template, loss_roles)
            )
            yield from ((*key, part, *example) for part, example in enumerate(examples))

    turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = (
        _with_sections(turns, max_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_partition_rows(
        sorted_turns.select("conv_id", "section", "role", "text"),
        generate_examples,
        _EXAMPLE_SCHEMA,
    )


def find_long_conversations(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Return each ``conv_id`` exceeding ``max_turns``, with a broadcast hint if there are few."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(F.col("count") > max_turns).select("conv_id")
    )
    return broadcast_if_small(long_conv_ids, MAX_NARROW_BROADCAST_ROWS)


def render_with_spans(
    turns: Sequence[Turn], template: Template, loss_roles: Collection[str]
) -> Iterator[tuple[str, bool, list[tuple]]]:
    """Render turns incrementally and yield ``(text, rewritten, spans)`` for each example."""
    prev_output, rewritten, spans = "", False, []
    for i, turn in enumerate(turns):
        output = template(turns[: i + 1])
        text_start, text_end = _find_text_span(turns[:i], turn.role, output, template)
        start = min(len(prev_output), text_start)
        if not output.startswith(prev_output):
            yield prev_output, rewritten, spans
            rewritten, spans, start = True, [], text_start
        spans.append(
            (
                turn.role,
                start,
                len(output),
                text_start,
                text_end,
                turn.role in loss_roles,
            )
        )
        prev_output = output
    yield prev_output, rewritten, spans


def map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's row tuples, in small batches to limit memory use."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            [column.to_pylist() for column in batch.slice(offset, _BATCH_ROWS).columns]
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        results = iter(transform(row for chunk in chunks for row in zip(*chunk)))
        while rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_partition, schema)


def _with_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a zero-based ``section`` that increments every ``max_turns`` distinct turn numbers.

    Only the turn numbers of long conversations are ranked, without reading the text column.
    """
    keys = ["conv_id", "turn"]
    long_conv_ids = find_long_conversations(turns, max_turns)
    if long_conv_ids.isEmpty():
        return turns.withColumn("section", F.lit(0))
    turn_numbers = join_groups(
        turns.select(*keys), long_conv_ids, ["conv_id"], "semi"
    ).distinct()
    ranked = number_within(
        turn_numbers, ["conv_id"], [F.asc_nulls_last("turn")], "rank"
    )
    overflow = ranked.selectExpr(*keys, f"(rank - 1) DIV {max_turns} AS section").where(
        "section > 0"
    )
    sections = broadcast_if_small(materialize(overflow), MAX_NARROW_BROADCAST_ROWS)
    return join_groups(turns, sections, keys).fillna(0, "section")


def _find_text_span(
    history: Sequence[Turn], role: str, output: str, template: Template
) -> tuple[int, int]:
    """Find the offsets of the last turn's text by diffing against renders with placeholder text.

    If the template omits the text, return an empty span at the end of the output.
    """
    output_a, output_b = (
        template([*history, Turn(role, placeholder)]) for placeholder in "AB"
    )
    if output_a == output_b:
        return len(output), len(output)
    start = _common_prefix_length(
        output_a[: _common_prefix_length(output_a, output_b)], output
    )
    tails = [text[start:][::-1] for text in (output_a, output_b, output)]
    return start, len(output) - min(
        _common_prefix_length(tails[0], tail) for tail in tails[1:]
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the common prefix, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        if left[low:mid] == right[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low
