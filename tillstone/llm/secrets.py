"""Incremental secret scanning over all versions of all files. Runs entirely in the JVM.

Each distinct text is a blob, identified by its SHA-256. The ledger is an output directory with two
tables that are published together: `scans` records the rule versions applied to each blob, and
`findings` holds their matches. A run scans only the (blob, rule version) pairs missing from `scans`.
The ledger stores positions only, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.hashing import row_hash
from tillstone.functions.sqltext import identifier
from tillstone.llm.frames import maybe_among, unpack_row, sanitized_text
from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize
from tillstone.sources.store import Release, Store

SCANS_TABLE = "scans"
FINDINGS_TABLE = "findings"
# Compact the ledger's appends after this many runs to keep the file count low.
_RUNS_PER_MERGE = 16


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must never match the empty string.

    Matches are leftmost and do not overlap. Those whose `group` is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that editing a rule triggers a rescan of existing blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Credential assignments, cloud access key ids and long hex strings, then other well-known credential formats.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def scan_secrets(
    versions: DataFrame,
    path_cols: Sequence[str] = ("doc_id",),
    ledger: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Find secrets in the `text` of every row. `path_cols` identify the text's location, such as file and commit.

    Returns the path columns, `blob` and `spans` for every row. Each span has a `kind`, a `start` and an
    exclusive `end` in code points; spans are sorted by start, then by rule order. If no `ledger`
    directory is given, a new ledger is created in the scratch directory.

    A null text is treated as empty, and texts are never truncated. Paths may be null or duplicated;
    each row gets the findings for its own text. Extra columns are ignored.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("a scan needs rules, each of a kind of its own")
    path_cols = [F.col(identifier(name)) for name in path_cols]
    hashed_df = versions.select(
        F.struct(*path_cols).alias("row"),
        row_hash(*path_cols).alias("path_hash"),
        F.unhex(F.sha2(sanitized_text(), 256)).alias("blob"),
        sanitized_text().alias("text"),
    )
    paths = materialize(hashed_df.drop("text"))
    with Release(versions.sparkSession, ledger, _RUNS_PER_MERGE) as release:
        if is_first_run := SCANS_TABLE not in release:
            release.create(SCANS_TABLE, "blob binary, rules array<string>")
            release.create(
                FINDINGS_TABLE, "blob binary, rule string, start bigint, end bigint"
            )
        pending_df = materialize(_pending_scans(paths, release, rules))
        if not pending_df.isEmpty():
            # Few texts are pending after the first run, so prefilter to avoid shuffling the rest.
            texts = (
                hashed_df
                if is_first_run
                else maybe_among(hashed_df, pending_df, "path_hash")
            )
            # Joining on one representative path per blob scans each text once and avoids skew from its duplicates.
            release.append(
                FINDINGS_TABLE,
                _scan(texts.join(pending_df, ["blob", "path_hash"]), rules),
            )
            release.append(SCANS_TABLE, pending_df.select("blob", "rules"))
    findings_df = lookup_join(paths, _findings_per_blob(release, rules), "blob", "left")
    return unpack_row(
        findings_df, blob=F.lower(F.hex("blob")), spans=F.coalesce("spans", F.array())
    )


def _pending_scans(
    paths: DataFrame, ledger: Store, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob that still needs scanning, with its missing `rules` and one representative path."""
    completed_df = (
        ledger.read(SCANS_TABLE)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("done"))
    )
    blobs = (
        paths.groupBy("blob")
        .agg(F.min("path_hash").alias("path_hash"))
        .join(completed_df, "blob", "left")
    )
    missing_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("done", F.array())
    )
    return blobs.select("blob", "path_hash", missing_rules.alias("rules")).filter(
        F.size("rules") > 0
    )


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Locate rule matches. Spark's regex extraction gives no offsets, so use a running sum of gap and match lengths."""
    rule_matches = [
        F.struct(
            F.lit(rule.version).alias("rule"), _match_lengths(rule).alias("matches")
        )
        for rule in rules
    ]
    matches = (
        texts.select("blob", F.inline(F.array(*rule_matches)))
        .select("blob", "rule", F.posexplode("matches").alias("number", "lengths"))
        .select("blob", "rule", "number", "lengths.*")
        .distinct()
    )
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    return with_offsets.filter("accepted").select(
        "blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def _match_lengths(rule: SecretRule) -> Column:
    """For each match of a pending rule, return the preceding `gap`, its `length` and whether it is `accepted`."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", pattern), lambda gap: F.length(gap))
    lengths = F.transform(
        F.regexp_extract_all("text", pattern, 0), lambda match: F.length(match)
    )
    values = F.regexp_extract_all("text", pattern, rule.group)
    accepted = F.transform(values, lambda value: F.length(value) >= rule.min_length)
    applies = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(
        applies,
        F.arrays_zip(
            gaps.alias("gap"), lengths.alias("length"), accepted.alias("accepted")
        ),
    )


def _findings_per_blob(ledger: Store, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect each blob's findings for these rule versions. Those of other versions stay in the ledger, unreported."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    current_findings = (
        ledger.read(FINDINGS_TABLE)
        .withColumn("rule_no", rule_position)
        .filter("rule_no > 0")
    )
    with_kind = current_findings.withColumn(
        "kind", F.element_at(F.lit([rule.kind for rule in rules]), F.col("rule_no"))
    )
    sorted_spans_sql = "sort_array(collect_list(struct(start, rule_no, kind, end)))"
    return with_kind.groupBy("blob").agg(
        F.expr(
            f"transform({sorted_spans_sql}, s -> struct(s.kind, s.start, s.end)) AS spans"
        )
    )
