"""Detect credentials in text, including multi-part credentials that are only recognizable in combination.

A short password, username or database address is weak evidence on its own. Each is reported only when a
complementary match occurs nearby in the same paragraph or section. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallywire.llm.corpus import doc_id, row_key, staged, sanitized_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule. ``strong`` matches are always reported. ``value`` is (group, min length, max length)."""

    kind: str
    role: str | None
    regex: str
    strong: bool = False
    value: tuple[int, int, int | None] | None = None


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
PATTERNS = (
    CredentialPattern(
        "assign", SECRET, _ASSIGNMENT_PATTERN, strong=True, value=(2, 12, None)
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}", strong=True),
    CredentialPattern("short_secret", SECRET, _ASSIGNMENT_PATTERN, value=(2, 4, 11)),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{24,}={0,2}",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user_?name|user|login|client_?id|access_?key_?id){_ASSIGNMENT_OPERATOR}[\w.@-]{{3,}}",
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"(?i)(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}://[\w.~:/?#@%&=+-]*[\w/]",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host_?name|host|server|endpoint){_ASSIGNMENT_OPERATOR}\w[\w.-]{{2,}}(?::\d{{2,5}})?",
    ),
)
# A blank line or a line with a [section] heading starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "scope", None, r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\])"
)


def find_credentials(
    docs: DataFrame, patterns: Sequence[CredentialPattern] = PATTERNS, reach: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: structs of ``kind``, ``role``, ``start``, ``end`` and ``linked``.

    Matches are leftmost and non-overlapping within a kind. Offsets are zero-based code point positions with an
    exclusive end. Spans are sorted by start, then by their order in ``patterns``. A secret and an identifier or
    endpoint are linked to each other if they are in the same scope and at most ``reach`` characters apart.
    ``linked`` lists the roles of a span's linked matches.

    Null or empty text has no spans. Rows are scanned independently, so null ids, duplicate ids and duplicate
    rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    scanned = staged(_scan_patterns(docs, [*patterns, _SCOPE_BREAK]))
    matches = staged(_locate_matches(scanned, [*patterns, _SCOPE_BREAK]))
    linked = matches.join(
        _join_complementary_matches(matches, reach),
        ["row_key", "number", "start"],
        "left",
    )
    roles = coalesce("linked", array().cast("array<string>")).alias("linked")
    span = struct(
        "start", "number", struct("kind", "role", "start", "end", roles).alias("span")
    )
    findings = linked.where(col("strong") | col("linked").isNotNull())
    doc_spans = findings.groupBy("row_key").agg(
        sort_array(collect_list(span))["span"].alias("spans")
    )
    spans = coalesce("spans", array().cast(doc_spans.schema["spans"].dataType))
    return (
        scanned.select("row_key", "doc_id")
        .join(doc_spans, "row_key", "left")
        .select("doc_id", spans.alias("spans"))
    )


def _scan_patterns(docs: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """Compute the lengths of the matches and of the gaps before them, for each row and pattern.

    Patterns that are only reported near a secret are skipped for documents with no secret match.
    """
    text = col("text")

    def extract_matches(pattern: CredentialPattern) -> Column:
        return regexp_extract_all(text, lit(pattern.regex), 0)

    primary_patterns = {
        f"found_{n}": p for n, p in enumerate(patterns) if p.strong or p.role == SECRET
    }
    context_patterns = {
        f"found_{n}": p
        for n, p in enumerate(patterns)
        if f"found_{n}" not in primary_patterns
    }
    has_secret = reduce(
        or_,
        (size(name) > 0 for name, p in primary_patterns.items() if p.role == SECRET),
        lit(False),
    )
    extracted = (
        docs.select(row_key(), doc_id(), sanitized_text())
        .withColumns(
            {
                name: extract_matches(pattern)
                for name, pattern in primary_patterns.items()
            }
        )
        .withColumns(
            {
                name: when(has_secret, extract_matches(pattern))
                for name, pattern in context_patterns.items()
            }
        )
    )

    def summarize_matches(index: int, pattern: CredentialPattern) -> Column:
        matches = col(f"found_{index}")
        sizes = transform(
            matches,
            lambda match: struct(
                F.length(match).alias("size"), _has_valid_length(match, pattern)
            ),
        )
        gaps = transform(split(text, pattern.regex), lambda gap: F.length(gap))
        scan = struct(
            lit(index).alias("number"), sizes.alias("matches"), gaps.alias("gaps")
        )
        return when(size(matches) > 0, scan)

    scans = array_compact(
        array(
            *(
                summarize_matches(index, pattern)
                for index, pattern in enumerate(patterns)
            )
        )
    )
    return extracted.select("row_key", "doc_id", scans.alias("scans"))


def _has_valid_length(match: Column, pattern: CredentialPattern) -> Column:
    if pattern.value is None:
        return lit(True).alias("fits")
    group, min_length, max_length = pattern.value
    length = F.length(regexp_extract(match, pattern.regex, group))
    return (
        length >= min_length
        if max_length is None
        else length.between(min_length, max_length)
    ).alias("fits")


def _locate_matches(
    scanned: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per match, with offsets from cumulative gap and match lengths and scope from prior breaks."""
    matched_docs = scanned.where(size("scans") > 0).dropDuplicates(["row_key"])
    scans = matched_docs.select("row_key", inline("scans"))
    pairs = posexplode(
        arrays_zip("matches", F.slice("gaps", 1, size("matches")).alias("gaps"))
    )
    matches = scans.select("row_key", "number", pairs).select(
        "row_key", "number", "pos", "col.matches.*", col("col.gaps").alias("gap")
    )
    end = F.sum(col("gap") + col("size")).over(
        Window.partitionBy("row_key", "number").orderBy("pos")
    )
    with_offsets = (
        matches.withColumn("end", end)
        .where("fits")
        .withColumns(
            {"start": col("end") - col("size")}
            | {
                name: lit([getattr(p, name) for p in patterns])[col("number")]
                for name in ("kind", "role", "strong")
            }
        )
    )
    scope = count_if(col("role").isNull()).over(
        Window.partitionBy("row_key").orderBy("start")
    )
    with_scope = with_offsets.select(
        "row_key",
        "number",
        "kind",
        "role",
        "strong",
        "start",
        "end",
        scope.alias("scope"),
    )
    return with_scope.where(col("role").isNotNull())


def _join_complementary_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Range-join each match, padded by ``reach``, to the complementary matches in its scope.

    Matches are first aggregated to one extent per role and offset bin, so the join scales linearly with the
    match count regardless of density. A padded match is longer than a bin, which keeps the overlap check exact.
    """
    bin_size = max(reach, 1)

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / bin_size), floor(high / bin_size)))

    start, end = col("start"), col("end")
    extents = (
        matches.withColumn("cell", explode_bins(start, end))
        .groupBy("row_key", "scope", "cell", col("role").alias("other"))
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    is_nearby = (col("first") <= end + reach) & (col("last") >= start - reach)
    is_complementary = (col("role") == SECRET) != (col("other") == SECRET)
    pairs = matches.withColumn("cell", explode_bins(start - reach, end + reach)).join(
        extents, ["row_key", "scope", "cell"]
    )
    return (
        pairs.where(is_nearby & is_complementary)
        .groupBy("row_key", "number", "start")
        .agg(sort_array(collect_set("other")).alias("linked"))
    )
