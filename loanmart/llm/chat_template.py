"""Render canonical turns as training text with a loss mask, in a reversible format.

    [SYS]be brief[/SYS][INST]hello[/INST]<s>hi</s>[ROLE]tool[TEXT]42[/ROLE]

Control strings inside a role or text are escaped with a backslash after their first character, and
backslashes are doubled. This prevents delimiter injection and keeps the round trip lossless.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, transform

from loanmart.llm.chat_layouts import Turn
from loanmart.llm.documents import unwrap_rows, wrap_rows

# Opening and closing delimiters for the standard roles, followed by those for custom roles.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"
CONTROL_STRINGS = (
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    _ROLE,
    _TEXT,
    _ROLE_END,
)

_LOSS_ROLE = "assistant"
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}

_FORMATTED_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def format_chats(chats: DataFrame) -> DataFrame:
    """Render each row's `turns`, adding the `formatted` text and the assistant's `loss_spans`.

    Spans are code point offsets and exclude delimiters. A null turn, role or text is treated as
    empty, while null `turns` produce null outputs. A conversation too long for one row may be split
    across rows and the rendered texts concatenated. Existing `formatted` and `loss_spans` columns
    are overwritten; all other columns pass through.
    """

    @arrow_udf(_FORMATTED_SCHEMA)
    def render_udf(chat_turns: pa.Array) -> pa.Array:
        results = [
            (
                None
                if turns is None
                else render((turn["role"], turn["text"]) for turn in turns)
            )
            for turns in (chat.as_py() for chat in chat_turns)
        ]
        fields = {"formatted": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)}
        return pa.array(results, pa.struct(fields))

    turns = transform(
        "turns",
        lambda turn: struct(
            *(coalesce(turn[name], lit("")).alias(name) for name in ("role", "text"))
        ),
    )
    wrapped_df = wrap_rows(chats, chat=render_udf(turns))
    return unwrap_rows(
        wrapped_df, formatted=col("chat.formatted"), loss_spans=col("chat.loss_spans")
    )


def render(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and the (start, end) offsets of each assistant message."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            f"{_ROLE}{escape(role)}{_TEXT}",
            _ROLE_END,
        )
        parts.append(f"{opening}{escape(text)}{closing}")
        if role == _LOSS_ROLE:
            spans.append(
                (offset + len(opening), offset + len(parts[-1]) - len(closing))
            )
        offset += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """Parse formatted text back into its turns."""
    _, *parts = _CONTROL_PATTERN.split(formatted)
    turns, role = [], ""
    for delimiter, content in zip(parts[::2], parts[1::2]):
        if delimiter == _ROLE:
            role = unescape(content)
        elif delimiter == _TEXT or delimiter in _ROLE_BY_OPENING_DELIMITER:
            turns.append(
                (_ROLE_BY_OPENING_DELIMITER.get(delimiter, role), unescape(content))
            )
    return turns


def escape(text: str) -> str:
    """Escape backslashes and control strings."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)
