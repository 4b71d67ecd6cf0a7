"""Detect credentials and distinguish live secrets from copied examples, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    length,
    lit,
    overlay,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.columns import document_key, join_document_results
from tallyhouse.llm.staging import store
from tallyhouse.sources.scratch import frees_scratch


@dataclass(frozen=True)
class SecretRule:
    """A regex whose group `value_group` captures a candidate secret of at least `min_length` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Matches of these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# These rules are prone to false positives, so a match is reported only if it is `live` and no base rule covers it.
LOOSE_RULES = (
    SecretRule("url", r"://[^\s/:@]+:([^\s/@]+)@", 1, 6),
    SecretRule("opaque", "[A-Za-z0-9+_-]{24,}"),
)
BASE_KINDS = [rule.kind for rule in BASE_RULES]
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|123456"
)
FINDING_TYPE = """struct<start: bigint, rule: int, end: bigint, kind: string, value_sha256: string,
    repositories: bigint, owners: bigint, verdict: string>"""


@frees_scratch
def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName = "doc_id",
    owner: ColumnOrName = "source",
    example_owners: int = 3,
) -> DataFrame:
    """Add `secrets`, an array of each document's candidate credentials and their prevalence in the corpus.

    Each finding has a `kind`, a span in code points (`end` is exclusive), the SHA-256 of its value, and the counts
    of distinct `repositories` and `owners` with that value. The value itself is never stored. Findings are sorted
    by start and then by rule. The `verdict` is the first of these that applies:

    - `example`: at least `example_owners` owners have it, so it was copied from documentation or a template;
    - `weak`: it has too few distinct characters, is a placeholder, or lacks either letters or digits;
    - `shared`: more than one owner has it;
    - `live`: it looks generated and belongs to a single owner, in any number of repositories.

    Null and empty texts have no findings, and texts are never truncated. Null owners count as one owner, and null
    repositories as one per owner. Duplicate rows get the same findings and do not inflate the counts. Other columns
    pass through, except that an existing `secrets` column is replaced. Empty input returns no rows.
    """
    ownership_columns = [
        xxhash64(as_column(repository)).alias("repository"),
        xxhash64(as_column(owner)).alias("owner"),
    ]
    candidates = store(
        _extract_candidates(
            docs.select(document_key().alias("doc"), *ownership_columns, "text")
        ),
        row_size=lit(3),
    )
    with_counts = candidates.rows.join(
        candidates.lookup_within(_count_distinct_owners(candidates.rows)),
        "value_sha256",
    )
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(~col("looks_generated"), "weak")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    is_base_rule = col("kind").isin(BASE_KINDS)
    max_base_end = F.max(when(is_base_rule, col("end")).otherwise(0)).over(
        Window.partitionBy("doc").orderBy("start")
    )
    classified = with_counts.withColumns(
        {"verdict": verdict, "is_new": col("end") > max_base_end}
    )
    reported = classified.filter(
        is_base_rule | (col("is_new") & (col("verdict") == "live"))
    )
    finding = struct(
        "start",
        "rule",
        "end",
        "kind",
        "value_sha256",
        "repositories",
        "owners",
        "verdict",
    )
    findings_by_doc = reported.groupBy("doc").agg(
        sort_array(collect_set(finding)).alias("secrets")
    )
    findings = store(findings_by_doc, row_size=4 * size("secrets")).lookup()
    return join_document_results(
        docs, findings, {"secrets": array().cast(f"array<{FINDING_TYPE}>")}
    )


def redact_secrets(
    scanned: DataFrame, verdicts: tuple[str, ...] = ("live", "shared"), mask: str = "*"
) -> DataFrame:
    """Mask the `scan_secrets` findings whose verdict is in `verdicts`, preserving text length."""

    def mask_finding(text: Column, finding: Column) -> Column:
        replacement = repeat(lit(mask), (finding["end"] - finding["start"]).cast("int"))
        return overlay(text, replacement, (finding["start"] + 1).cast("int"))

    findings_to_redact = F.filter(
        "secrets", lambda finding: finding["verdict"].isin(*verdicts)
    )
    return scanned.withColumn(
        "text", aggregate(findings_to_redact, col("text"), mask_finding)
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match that meets `min_length`. Offsets are running sums of gap and match lengths."""
    rules = BASE_RULES + LOOSE_RULES
    matches = concat(
        *[_matches(rule_index, rule) for rule_index, rule in enumerate(rules)]
    )
    exploded = docs.select("doc", "repository", "owner", inline(matches)).distinct()
    match_window = Window.partitionBy("doc", "repository", "owner", "rule").orderBy(
        "number"
    )
    candidates = exploded.withColumn(
        "end", F.sum(col("gap") + col("length")).over(match_window)
    ).filter("long_enough")
    kind = get(lit([rule.kind for rule in rules]), col("rule"))
    spans = candidates.withColumns({"start": col("end") - col("length"), "kind": kind})
    return spans.drop("number", "gap", "length", "long_enough")


def _matches(rule_index: int, rule: SecretRule) -> Column:
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.value_group).alias("value"),
    )

    def build_match_struct(part: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("long_enough"),
            sha2(part["value"], 256).alias("value_sha256"),
            _looks_generated(part["value"]).alias("looks_generated"),
        )

    match_structs = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    return when(col("text").rlike(rule.pattern), match_structs).otherwise(array())


def _looks_generated(value: Column) -> Column:
    has_enough_distinct_chars = size(array_distinct(split(value, ""))) >= 8
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _count_distinct_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, aggregating in stages to avoid skew from common values."""
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    counts_by_owner = occurrences.groupBy("value_sha256", "owner").count()
    return counts_by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
