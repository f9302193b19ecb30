"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's fingerprint is a hash of its nested field paths. Each fingerprint is matched once against
the declared layouts, and its records are converted using the layout that matches the most fields.
To support a new source, declare a new `Layout`; no conversion code is needed.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from loanmart.llm.documents import unwrap_rows, sanitized_text, wrap_rows
from loanmart.llm.tasks import Columns, map_texts

Turn = tuple[str, str]

TURNS_TYPE = "array<struct<role: string, text: string>>"

_RESULT_TYPES = {
    "fingerprint": "string",
    "paths": "array<string>",
    "layout": "string",
    "turns": TURNS_TYPE,
}


@dataclass(frozen=True)
class SingleTurnSpec:
    """Spec for extracting one turn with a fixed role from the text at a dotted path.

    Attributes:
        then: path to additional text, appended after a blank line if non-empty.
        optional: whether the turn may be absent. Empty optional turns are omitted.
    """

    role: str
    path: str
    then: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must contain."""
        return set() if self.optional else {self.path}

    def turns(self, record: dict) -> list[Turn]:
        """Extract this spec's turns from a record."""
        text = _extract_text(record, self.path)
        if self.then and (extra_text := _extract_text(record, self.then)):
            text = f"{text}\n\n{extra_text}"
        return [] if self.optional and not text else [(self.role, text)]


@dataclass(frozen=True)
class TurnListSpec:
    """Spec for extracting one turn per element of the list at a dotted path.

    Attributes:
        role, text: paths relative to an element. A `[]` suffix concatenates the texts in a list.
        roles: mapping from source roles to canonical roles. Unmapped roles are unchanged.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths a record must contain."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: dict) -> list[Turn]:
        """Extract this spec's turns from a record."""
        elements = list(_iter_values_at_path(record, f"{self.path}[]".split(".")))
        roles = [_extract_text(element, self.role) for element in elements]
        texts = [_extract_text(element, self.text) for element in elements]
        return [(self.roles.get(role, role), text) for role, text in zip(roles, texts)]


@dataclass(frozen=True)
class Layout:
    """A named record format, defined by an ordered sequence of turn specs."""

    name: str
    parts: tuple[SingleTurnSpec | TurnListSpec, ...]

    def required_paths(self) -> set[str]:
        """Return the field paths a record must contain."""
        return set().union(*(spec.required_paths() for spec in self.parts))


_SYSTEM_TURN = SingleTurnSpec("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts in public instruction and chat datasets.
LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, TurnListSpec("messages", "role", "content"))),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, TurnListSpec("messages", "role", "content[].text")),
    ),
    Layout(
        "contents",
        (_SYSTEM_TURN, TurnListSpec("contents", "role", "parts[].text", _ROLE_ALIASES)),
    ),
    Layout(
        "conversations",
        (_SYSTEM_TURN, TurnListSpec("conversations", "from", "value", _ROLE_ALIASES)),
    ),
    Layout(
        "dialogue",
        (_SYSTEM_TURN, TurnListSpec("dialogue.turns", "speaker", "utterance")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "instruction", then="input"),
            SingleTurnSpec("assistant", "output"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "prompt"),
            SingleTurnSpec("assistant", "completion"),
        ),
    ),
    Layout(
        "response",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "prompt"),
            SingleTurnSpec("assistant", "response"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM_TURN,
            SingleTurnSpec("user", "question"),
            SingleTurnSpec("assistant", "answer"),
        ),
    ),
)


def normalize_chats(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` and add `fingerprint`, `paths`, `layout` and `turns` (`role`, `text`).

    No rows are dropped. Records that match no layout get null `layout` and `turns`; records that
    are null or not JSON objects also get a null `fingerprint`. Null roles and texts become empty
    strings, and non-string values are serialized as JSON. Ties go to the first layout listed.
    Existing columns with these four names are overwritten; all others pass through.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    wrapped = wrap_rows(
        records,
        read=map_texts(
            partial(_convert_records, layouts), schema, sanitized_text("record")
        ),
    )
    return unwrap_rows(wrapped, **{name: col("read")[name] for name in _RESULT_TYPES})


def count_records_by_fingerprint(normalized: DataFrame) -> DataFrame:
    """Count `records` per fingerprint to identify layouts that still need to be declared."""
    return normalized.groupBy("fingerprint", "paths", "layout").agg(
        count("*").alias("records")
    )


def _convert_records(layouts: Sequence[Layout], texts: pa.Array) -> Columns:
    layout_cache: dict[str, Layout | None] = {}
    rows = []
    for text in texts.to_pylist():
        record, paths = _parse_record(text)
        if record is None:
            rows.append((None, None, None, None))
            continue
        fingerprint = hashlib.sha256(json.dumps(paths).encode()).hexdigest()[:16]
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = _select_best_layout(layouts, set(paths))
        if layout := layout_cache[fingerprint]:
            turns = [turn for spec in layout.parts for turn in spec.turns(record)]
            rows.append((fingerprint, paths, layout.name, turns))
        else:
            rows.append((fingerprint, paths, None, None))
    return dict(zip(_RESULT_TYPES, map(list, zip(*rows))))


def _parse_record(text: str) -> tuple[dict | None, list[str]]:
    try:
        record = json.loads(text)
        paths = sorted(
            {
                _replace_lone_surrogates(path[1:])
                for path in set(_iter_field_paths(record, ""))
            }
        )
    except (ValueError, RecursionError):
        return None, []
    return (record, paths) if isinstance(record, dict) else (None, [])


def _iter_field_paths(value: object, prefix: str) -> Iterator[str]:
    """Recursively yield the path of every field. List elements share a single path."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield f"{prefix}.{name}"
            yield from _iter_field_paths(child, f"{prefix}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{prefix}[]")


def _select_best_layout(layouts: Sequence[Layout], paths: set[str]) -> Layout | None:
    def count_path_segments(layout: Layout) -> int:
        return sum(len(path.split(".")) for path in layout.required_paths())

    candidates = [layout for layout in layouts if layout.required_paths() <= paths]
    return max(candidates, key=count_path_segments, default=None)


def _iter_values_at_path(value: object, segments: Sequence[str]) -> Iterator[object]:
    """Yield the values at a path. A string in place of a list of parts is yielded as is."""
    if not segments or isinstance(value, str):
        yield value
    elif isinstance(value, dict):
        child = value.get(segments[0].removesuffix("[]"))
        for element in (
            child if segments[0].endswith("[]") and isinstance(child, list) else [child]
        ):
            yield from _iter_values_at_path(element, segments[1:])


def _extract_text(record: object, path: str) -> str:
    values = (
        _iter_values_at_path(record, path.split("."))
        if isinstance(record, dict)
        else ()
    )
    texts = (
        v if isinstance(v, str) else json.dumps(v) for v in values if v is not None
    )
    return _replace_lone_surrogates("".join(texts))


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`, since JSON allows them but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()
