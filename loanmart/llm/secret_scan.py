"""Incrementally scan all file versions for secrets, deduplicating by content.

A blob is file content addressed by its SHA-256. The scan cache records the rule versions applied
to each blob and their findings. It stores offsets, never the secrets themselves. A new commit only
requires scanning its new blobs, and a new or edited rule only requires a scan with that rule.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from loanmart.llm.documents import unwrap_rows, wrap_rows
from loanmart.llm.hot_keys import detect_hot_keys
from loanmart.llm.spans import replace_spans
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.operators.skew import skew_aware_join
from loanmart.runtime import materialize, new_work_path
from loanmart.sources.batches import BatchTable
from loanmart.sources.folders import Folder


@dataclass(frozen=True)
class Rule:
    """A rule for one kind of secret. Each finding spans a full leftmost, non-overlapping match.

    Attributes:
        pattern: a Java regular expression that must not match the empty string.
        hints: substrings used as a prefilter, so most texts skip the regex. Every match must
            contain at least one.
        group, min_length: a match is dropped if this capture group is shorter than `min_length`.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
        hints=("PRIVATE KEY",),
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hints=(".eyJ",)
    ),
    Rule("url_login", r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)", hints=("://",)),
)


class BlobScanCache:
    """A persistent cache of scan results per blob. Each update atomically appends one batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per `blob` scan, with the `rule_versions` applied and their `findings`."""
        return BatchTable(self._folder).read()

    def update(self, df: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan each blob (`blob`, `text`) with any rules not yet applied, and cache the results."""
        table = BatchTable(self._folder)
        rule_versions = lit([rule.version for rule in rules])
        if table.exists():
            applied_versions = flatten(collect_list("rule_versions")).alias("applied")
            scanned_df = table.read().groupBy("blob").agg(applied_versions)
            missing_versions = array_except(rule_versions, coalesce("applied", array()))
            blobs_df = df.select("blob").distinct().join(scanned_df, "blob", "left")
            pending_df = blobs_df.select(
                "blob", missing_versions.alias("rule_versions")
            )
            pending_df = materialize(pending_df.filter(size("rule_versions") > 0))
            to_scan_df = (
                prefilter_by_keys(df, pending_df, "blob")
                .dropDuplicates(["blob"])
                .join(pending_df, "blob")
            )
        else:
            to_scan_df = df.dropDuplicates(["blob"]).withColumn(
                "rule_versions", rule_versions
            )
        table.append(_scan_blobs(to_scan_df, rules))

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each `blob` these rules matched, with its `secrets` sorted by start, then rule."""
        rule_versions = lit([rule.version for rule in rules])
        df = self.entries().select("blob", inline("findings"))
        ranked_df = df.withColumn(
            "rank", array_position(rule_versions, col("rule_version"))
        )
        sorted_spans = sort_array(collect_list(struct("start", "rank", "kind", "end")))
        secrets = transform(
            sorted_spans,
            lambda x: struct(*(x[key].alias(key) for key in ("kind", "start", "end"))),
        )
        return (
            ranked_df.filter("rank > 0").groupBy("blob").agg(secrets.alias("secrets"))
        )


def find_secrets(
    df: DataFrame,
    cache_path: str | None = None,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a `secrets` column with the span and `kind` of each secret in `text`.

    Null text is treated as empty. Duplicate rows and rows with null keys each get their findings.
    Other columns pass through, but an existing `secrets` column is overwritten.

    Args:
        cache_path: the scan cache directory to read and update. If omitted, all blobs are scanned.
        keys: the columns that identify a file version, such as path and commit. They salt the
            join so that rows with a very common blob are spread across tasks.
    """
    return unwrap_rows(
        _with_secrets(df, cache_path, rules, keys), secrets=col("secrets")
    )


def redact_secrets(
    df: DataFrame,
    cache_path: str | None = None,
    rules: Sequence[Rule] = RULES,
    keys: Sequence[str] = ("doc_id",),
    replacement: str = "[redacted]",
) -> DataFrame:
    """Replace each span of `text` that `find_secrets` flags with `replacement`. Keeps all rows."""
    scanned_df = _with_secrets(df, cache_path, rules, keys)
    return unwrap_rows(
        scanned_df, text=replace_spans(col("row.text"), col("secrets"), replacement)
    )


def _with_secrets(
    df: DataFrame, cache_path: str | None, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    text = coalesce("text", lit(""))
    wrapped_df = wrap_rows(
        df, blob=unhex(sha2(text, 256)), text=text, name=xxhash64(*keys)
    )
    cache = BlobScanCache(spark, cache_path or new_work_path(spark, "blob-ledger"))
    cache.update(wrapped_df.select("blob", "text"), rules)
    # Materialize the findings so that Spark knows their size and can broadcast them if small.
    joined_df = skew_aware_join(
        wrapped_df,
        materialize(cache.findings(rules)),
        detect_hot_keys(wrapped_df, "blob"),
        ["name"],
    )
    return joined_df.withColumn("secrets", coalesce("secrets", array()))


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's `text` with the rules in its `rule_versions` and return cache entries."""
    matches = posexplode_outer(concat(*map(_matches, rules))).alias("number", "match")
    matches_df = blobs_df.select("blob", "rule_versions", matches).select(
        "*", "match.*"
    )
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    spans_df = matches_df.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    start = (col("end") - col("length")).alias("start")
    finding = when(col("passes"), struct("rule_version", "kind", start, "end"))
    return spans_df.groupBy("blob", "rule_versions").agg(
        collect_list(finding).alias("findings")
    )


def _matches(rule: Rule) -> Column:
    """Return a rule's matches, each with the `gap` since the previous match.

    Spark doesn't return match offsets, so the caller derives them from the gaps and lengths.
    """
    text, pattern = col("text"), lit(rule.pattern)

    def to_match_struct(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            lit(rule.kind).alias("kind"),
            length(match["before"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["secret"]) >= rule.min_length).alias("passes"),
        )

    raw_matches = arrays_zip(
        split(text, pattern).alias("before"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    has_hint = reduce(lambda acc, x: acc | x, map(text.contains, rule.hints))
    applies = (
        array_contains("rule_versions", rule.version)
        & has_hint
        & text.rlike(rule.pattern)
    )
    return when(applies, transform(raw_matches, to_match_struct)).otherwise(array())
