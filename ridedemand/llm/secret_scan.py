"""Secret scanning with proximity matching for multi-part credentials, using only Spark expressions.

Strong candidates, such as an access key or a long token in an assignment, are always reported.
Weak candidates, such as a username, a short password or an endpoint, are harmless on their own.
They are reported only when a partner (a complementary credential part) is nearby in the same scope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.documents import PassthroughColumns, document_key
from ridedemand.llm.spans import bind_once, merge_spans, replace_spans, prefix_scan
from ridedemand.llm.staging import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule whose candidates are the leftmost, non-overlapping matches of ``pattern``.

    Matches that fail the ``check`` regex are dropped. A rule with ``partners`` is weak: it
    requires a nearby candidate of one of those kinds. Patterns must not match a line break.
    """

    kind: str
    pattern: str
    check: str = ""
    partners: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"'<>,;]"""

RULES = (
    Rule(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        check=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{12}}",
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule(
        "identifier",
        rf"(?i)(user(_?name|_?id)?|login|account|(client|key|app)_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}}",
        partners=("assign", "hex", "password", "key"),
    ),
    Rule(
        "password",
        rf"(?i)(password|passwd|passphrase|pwd|secret){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
        partners=("access", "identifier", "endpoint"),
    ),
    Rule(
        "key",
        r"[A-Za-z0-9+/]{24,}={0,2}",
        check=r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9+])",
        partners=("access", "identifier"),
    ),
    Rule(
        "endpoint",
        rf"(?i)((https?|s?ftp|ssh|mysql|postgres(ql)?|mongodb|redis|amqp)://"
        rf"|(host(name)?|server|endpoint){_ASSIGNMENT_PATTERN}){_VALUE_CHAR_PATTERN}{{3,}}",
        partners=("assign", "access", "password"),
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if not rule.partners)

# A scope ends at a blank line or at a [section] header in a configuration file.
SCOPE_DELIMITER = r"\n[\x20\t\r]*\n|\n\["
MAX_PARTNER_DISTANCE = 200

_FINDING_FIELDS = (
    "start",
    "rule",
    "kind",
    "end",
    "byte_start",
    "byte_end",
    "partner_start",
)


def scan_secrets(documents: DataFrame, reach: int = MAX_PARTNER_DISTANCE) -> DataFrame:
    """Add a ``secrets`` column with the findings in each ``text``, sorted by start and then rule.

    Each finding has a ``rule`` index and ``kind``, ``start`` and exclusive ``end`` in code points,
    and ``byte_start`` and ``byte_end``. Weak findings also have the ``partner_start`` of the
    nearest partner, which is at most ``reach`` code points away.

    All rows are returned, including those with a duplicate or null ``doc_id``. Texts are scanned
    in full, and null or empty texts have no findings. Other columns are preserved, but an existing
    ``secrets`` column is overwritten.
    """
    passthrough = PassthroughColumns(documents)
    return passthrough.restore(
        _with_findings(documents, passthrough, reach), secrets=F.col("secrets")
    )


def redact_secrets(
    documents: DataFrame, marker: str = "[REDACTED]", reach: int = MAX_PARTNER_DISTANCE
) -> DataFrame:
    """Replace each merged span of findings in ``text`` with ``marker``.

    All rows and columns are preserved, and ``n_chars`` is updated if present. Rows without findings
    are unchanged, including those with null text.
    """
    spans = F.transform(
        "secrets",
        lambda finding: F.struct(
            finding.byte_start.alias("start"), finding.byte_end.alias("end")
        ),
    )
    passthrough = PassthroughColumns(documents)
    redacted = replace_spans(
        passthrough["text"].cast("binary"), merge_spans(spans), marker
    )
    scanned = _with_findings(documents, passthrough, reach).withColumn(
        "redacted", F.when(F.size("secrets") > 0, redacted.cast("string"))
    )
    updates = {"text": F.coalesce("redacted", passthrough["text"])}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(F.length("redacted"), passthrough["n_chars"])
    return passthrough.restore(scanned, **updates)


def _with_findings(
    documents: DataFrame, passthrough: PassthroughColumns, reach: int
) -> DataFrame:
    if reach < 1:
        raise ValueError(f"reach must be positive, not {reach}")
    matches = F.concat(
        *(_find_rule_matches(F.col("text"), rule_idx) for rule_idx in range(len(RULES)))
    )
    candidates = documents.select(document_key().alias("document"), F.inline(matches))
    # Deduplicate first: duplicate rows share a join key and would be paired with each other.
    candidates = materialize(candidates.distinct(), "secret-candidates")

    strong = candidates.filter(F.col("kind").isin(*STRONG_KINDS))
    findings = strong.unionByName(
        _confirm_weak_candidates(candidates, reach), allowMissingColumns=True
    )
    by_document = findings.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct(*_FINDING_FIELDS))).alias("secrets")
    )
    joined = passthrough.beside(document_key().alias("document")).join(
        by_document, "document", "left"
    )
    return joined.withColumn("secrets", F.coalesce("secrets", F.array()))


def _find_rule_matches(text: Column, rule_idx: int) -> Column:
    """Return one rule's candidates in ``text``, with their offsets and scope index.

    Spark returns matches without offsets, so they are computed as a running sum of the lengths of
    the matches and the gaps between them.
    """
    rule = RULES[rule_idx]

    def make_offset(chars: Column, octets: Column, scope: Column) -> Column:
        return F.struct(
            chars.alias("chars"), octets.alias("octets"), scope.alias("scope")
        )

    def compute_delta(match: Column, gap: Column) -> Column:
        segment = F.concat(gap, match)
        delimiter_count = F.regexp_count(gap, F.lit(SCOPE_DELIMITER))
        return make_offset(F.length(segment), F.octet_length(segment), delimiter_count)

    def add_offsets(a: Column, b: Column) -> Column:
        return make_offset(a.chars + b.chars, a.octets + b.octets, a.scope + b.scope)

    def build_candidate(match: Column, end: Column) -> Column:
        fields = F.struct(
            F.lit(rule_idx).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            (end.chars - F.length(match)).alias("start"),
            end.chars.alias("end"),
            (end.octets - F.octet_length(match)).alias("byte_start"),
            end.octets.alias("byte_end"),
            end.scope.alias("scope"),
        )
        return F.when(match.rlike(rule.check), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(F.zip_with(matches, gaps, compute_delta), add_offsets)
        candidates = F.array_compact(F.zip_with(matches, ends, build_candidate))
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _confirm_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return weak candidates that have a partner and are not contained in a strong candidate.

    The interval join uses bins of ``reach`` code points. Candidates of the same kind never overlap,
    so each bin holds only a few, regardless of document length or match density.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = F.floor((F.col("start") - margin) / reach)
        last_bin = F.floor((F.col("end") + margin) / reach)
        return F.explode(F.sequence(first_bin, last_bin)).alias("bin")

    weak = candidates.filter(~F.col("kind").isin(*STRONG_KINDS)).select(
        "*", explode_bins(reach)
    )
    partner_candidates = candidates.select(
        "document",
        "scope",
        explode_bins(0),
        F.struct("kind", "start", "end").alias("part"),
    )
    distance = F.expr("greatest(part.start - end, start - part.end)")
    allowed_pairs = [
        f"{rule.kind}+{partner}" for rule in RULES for partner in rule.partners
    ]
    is_partner = F.concat_ws("+", "kind", "part.kind").isin(
        allowed_pairs
    ) & distance.between(0, reach)
    is_covered = F.col("part.kind").isin(*STRONG_KINDS) & F.expr(
        "part.start <= start AND end <= part.end"
    )
    return (
        weak.join(partner_candidates, ["document", "scope", "bin"])
        .filter(is_partner | is_covered)
        .groupBy(*candidates.columns)
        .agg(
            F.min(F.when(is_partner, F.struct(distance, "part.start"))).start.alias(
                "partner_start"
            ),
            F.bool_or(is_covered).alias("covered"),
        )
        .filter("NOT covered")
        .drop("covered")
    )
