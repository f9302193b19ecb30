"""Detect and redact personal data (PII) using validated regex patterns and a trained tagger.

The patterns match email addresses, IPv4 addresses, card numbers and international phone numbers.
The conditional random field in `shape_tagger.py` adds any other kinds and formats present in its
labelled training data. The corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from loanmart.llm.documents import unwrap_rows, sanitized_text, wrap_rows
from loanmart.llm.shape_tagger import ShapeTagger, Span
from loanmart.llm.spans import replace_spans
from loanmart.llm.tasks import Columns, map_texts

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


@dataclass(frozen=True)
class _PiiPattern:
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool


# (*SKIP) doesn't change the matches. It avoids retrying a long failing run at every position.
_PII_PATTERNS = {
    "email": _PiiPattern(
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ),
    "ip": _PiiPattern(
        regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ipv4_address
    ),
    "card": _PiiPattern(regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": _PiiPattern(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)

# Every pattern requires at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


def train_tagger(
    labelled: DataFrame, max_examples: int = 5000, epochs: int = 60
) -> ShapeTagger:
    """Fit the tagger on short passages, each with `text` and `spans` (`kind`, `start`, `end`).

    At most `max_examples` rows are used, sampled by a hash of their text. Null spans and spans
    with a null field are ignored. A tagger trained without any spans detects nothing.
    """
    sample = (
        labelled.select(sanitized_text(), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
    )
    examples = sample.collect()
    texts = pa.array([example.text for example in examples], pa.string())
    annotations = [
        [(s.kind, s.start, s.end) for s in example.spans or () if s]
        for example in examples
    ]
    return ShapeTagger.fit(
        texts, [[s for s in spans if None not in s] for spans in annotations], epochs
    )


def find_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Add a `personal_data` column listing the PII spans in each row's full `text`.

    Spans have `kind`, `start`, `end` and `by_pattern`, and are sorted by kind (pattern kinds first)
    and start. Each pattern's matches are leftmost and non-overlapping; those that fail validation
    are dropped. Tagger spans are added unless they overlap a valid match or fully match the pattern
    for their kind.

    Null text is treated as empty. Duplicate rows and other columns pass through, except that an
    existing `personal_data` column is replaced.
    """
    return docs.withColumn("personal_data", _detect_pii_spans(tagger))


def redact_personal_data(
    docs: DataFrame, tagger: ShapeTagger, replacement: str = "[redacted]"
) -> DataFrame:
    """Return all rows, replacing each `find_personal_data` span in `text` with `replacement`."""
    redacted = replace_spans(make_valid_utf8("row.text"), col("spans"), replacement)
    return unwrap_rows(wrap_rows(docs, spans=_detect_pii_spans(tagger)), text=redacted)


def _detect_pii_spans(tagger: ShapeTagger) -> Column:
    return map_texts(partial(_scan_texts, tagger), _FINDINGS_SCHEMA, sanitized_text())[
        "spans"
    ]


def _scan_texts(tagger: ShapeTagger, texts: pa.Array) -> Columns:
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    findings = []
    for text, passes_prefilter, tagger_spans in zip(
        texts, prefilter_mask, tagger.tag(texts)
    ):
        spans = (
            _combine_spans(text.as_py(), tagger_spans)
            if passes_prefilter or tagger_spans
            else []
        )
        findings.append(sorted(spans, key=lambda span: (kinds.index(span[0]), span[1])))
    return {"spans": findings}


def _combine_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans, is_matched = [], np.zeros(len(text), bool)
    for kind, pii_pattern in _PII_PATTERNS.items():
        for match in pii_pattern.pattern.finditer(text):
            if pii_pattern.is_valid(match[0]):
                spans.append((kind, *match.span(), True))
                is_matched[match.start() : match.end()] = True
    for kind, start, end in tagger_spans:
        matches_pattern = kind in _PII_PATTERNS and _PII_PATTERNS[
            kind
        ].pattern.fullmatch(text[start:end])
        if not matches_pattern and not is_matched[start:end].any():
            spans.append((kind, start, end, False))
    return spans
