"""Format rows of chat turns as training text with a loss mask."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.chat_template import compile_template
from tillroll.llm.texts import limit_arrow_batch_size
from tillroll.operators.joins import null_safe_join, join_lookup
from tillroll.operators.ordering import add_row_numbers, add_running_totals
from tillroll.workspace import stage

TURNS_PER_PART = 256

_ESCAPE_PATTERN = re.compile(r"&#([0-9]+);")
_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)


@dataclass(frozen=True)
class ChatFormat:
    """A :mod:`chat_template` template with its named control strings and additional constants."""

    template: str
    controls: Mapping[str, str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for control in self.controls.values():
            if re.search(r"[&;]|\A#?[0-9]*\Z", control):
                raise ValueError(
                    f"{control!r} could be part of an escape, so it cannot be escaped"
                )


CHATML = ChatFormat(
    template=r"""
        {%- for message in messages -%}
            {{ turn_start }}{{ message.role }}{{ "\n" }}
            {%- if message.role == "assistant" -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ turn_end + "\n" }}
        {%- endfor -%}
        {%- if add_generation_prompt -%}
            {{ turn_start + "assistant\n" }}
        {%- endif -%}
    """,
    controls={
        "turn_start": "<|im_start|>",
        "turn_end": "<|im_end|>",
        "text_end": "<|endoftext|>",
    },
    constants={"add_generation_prompt": False},
)


class ControlStringEscaper:
    """Escapes the first character of each control string as ``&#N;``, where N is its code point.

    The ``&`` of any existing ``&#N;`` sequence is also escaped, so :func:`unescape` is lossless.
    """

    def __init__(self, *controls: str):
        start_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        self._pattern = re.compile("|".join(["&(?=#[0-9]+;)", *start_patterns]))

    def __call__(self, text: str) -> str:
        return self._pattern.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by :class:`ControlStringEscaper`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse_chatml(text: str) -> Iterator[tuple[str, str]]:
    """Parse text formatted with ``CHATML`` into a ``(role, text)`` pair per turn."""
    return (
        (unescape(turn[1]), unescape(turn[2]))
        for turn in _CHATML_TURN_PATTERN.finditer(text)
    )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part`` (1-based), ``parts``, ``text`` and ``loss_spans``: the ``start``
    and ``end`` code point offsets of the template's generation blocks within that text. Control
    strings in roles and texts are escaped to prevent turn injection.

    Conversations are split into parts of up to ``turns_per_part`` rows, regardless of how the turns
    are numbered, and each part can be rendered by a separate task. Most conversations fit in one
    part; concatenating the parts of a longer one in order gives its full text.

    Null roles and texts are treated as empty, and no text is truncated. Null turns sort last. Rows
    with the same turn, including duplicates, are all kept, ordered by role and text. Rows with a
    null ``conv_id`` form one conversation. Empty input returns no rows. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    controls = chat_format.controls
    render = compile_template(
        chat_format.template, {**controls, **chat_format.constants}
    )
    escape_text = ControlStringEscaper(*controls.values())
    escape_role = ControlStringEscaper(*controls.values(), "\n")
    result_schema = StructType.fromDDL(
        "text string, loss_spans array<struct<start: int, end: int>>"
    )
    arrow_type = to_arrow_type(result_schema)

    def render_part(rows: list[dict], offset: int, total: int) -> tuple[str, list]:
        messages = (
            {"role": escape_role(r["role"]), "content": escape_text(r["text"])}
            for r in rows
        )
        buffer = render(messages, offset, total)
        return buffer.text(), buffer.marks

    @arrow_udf(result_schema)
    def render_udf(rows: pa.Array, offsets: pa.Array, totals: pa.Array) -> pa.Array:
        parts = (part.as_py() for part in rows)
        return pa.array(
            map(render_part, parts, offsets.tolist(), totals.tolist()), arrow_type
        )

    parts = limit_arrow_batch_size(_split_into_parts(turns, turns_per_part))
    parts = parts.withColumn("out", render_udf("rows", "earlier", "total"))
    return parts.select("conv_id", "part", "parts", "out.*")


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each part's sorted ``rows``, row offset (``earlier``) and conversation ``total``."""
    role, text = (
        make_valid_utf8(coalesce(c, lit(""))).alias(c) for c in ("role", "text")
    )
    row = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    rows = turns.select("conv_id", row.alias("row"))
    sorted_rows = sort_array(collect_list("row")).alias("rows")
    turn_counts = rows.groupBy("conv_id").agg(count("*").alias("total"))
    long_convs = stage(
        turn_counts.where(col("total") > turns_per_part), "conversations"
    )

    short_convs = (
        null_safe_join(rows, long_convs, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(sorted_rows)
    )
    short_convs = short_convs.selectExpr(
        "*", "1 part", "1L parts", "0L earlier", "bigint(size(rows)) total"
    )
    if long_convs.isEmpty():
        return short_convs
    numbered = _add_turn_positions(rows, long_convs).selectExpr(
        "*", f"int(place DIV {turns_per_part} + 1) AS part"
    )
    count_cols = {
        "parts": expr(f"(total - 1) DIV {turns_per_part} + 1"),
        "earlier": expr(f"(part - 1L) * {turns_per_part}"),
    }
    long_conv_parts = (
        numbered.groupBy("conv_id", "part", "total")
        .agg(sorted_rows)
        .withColumns(count_cols)
    )
    return short_convs.unionByName(long_conv_parts)


def _add_turn_positions(rows: DataFrame, long_convs: DataFrame) -> DataFrame:
    """Return the turns of ``long_convs`` with their 0-based position (``place``) and ``total``."""
    long_conv_rows = null_safe_join(rows, long_convs, "conv_id", "left_semi")
    # A materialized unique id breaks ties, so even identical rows can be sorted across tasks.
    long_conv_rows = stage(
        long_conv_rows.withColumn("serial", monotonically_increasing_id()), "turns"
    )
    numbered = add_row_numbers(
        long_conv_rows, ["conv_id", "row", "serial"], "place", start=0
    )
    end_offsets = add_running_totals(long_convs, ["conv_id"], through=col("total"))
    return join_lookup(numbered, end_offsets, "conv_id").withColumn(
        "place", expr("place - through + total")
    )
