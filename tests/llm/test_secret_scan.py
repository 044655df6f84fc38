"""All credentials, usernames and addresses in this file are fake test data."""

import hashlib
import random
import re

from ridedemand.llm.queries import secret_spans
from ridedemand.llm.secret_scan import (
    RULES,
    SCOPE_DELIMITER,
    redact_secrets,
    scan_secrets,
)
from tests.build import get_physical_plan
from tests.llm.build import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    with_conflicting_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0000000000"
FAKE_SECRET_KEY = "madeUpKey0MadeUpKey1/MadeUpKey2+MadeUpKe"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_spans(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def brute_force_spans(text, max_distance):
    """Return strong spans plus weak spans with a nearby partner, checking all candidate pairs."""
    strong_spans = find_strong_spans(text)
    weak_spans = [
        (rule, *m.span())
        for rule in RULES
        if rule.partners
        for m in re.finditer(rule.pattern, text, re.A)
        if re.search(rule.check, m[0])
    ]
    candidates = strong_spans + [
        (rule.kind, start, end) for rule, start, end in weak_spans
    ]
    paired_spans = [
        (rule.kind, start, end)
        for rule, start, end in weak_spans
        if not any(a <= start and end <= b for _, a, b in strong_spans)
        and any(
            kind in rule.partners
            and 0 <= max(a - end, start - b) <= max_distance
            and not re.search(SCOPE_DELIMITER, text[min(end, b) : max(start, a)])
            for kind, a, b in candidates
        )
    ]
    return sorted(strong_spans + paired_spans, key=lambda span: span[1])


def collect_findings(spark, texts, **options):
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [row.secrets for row in scanned_df.collect()]


def test_weak_matches_require_nearby_partner(spark):
    cases = {
        "pwd=hunter2 and nothing else": [],
        "user=kim at https://db.invalid/x": [],
        f"just {FAKE_SECRET_KEY}": [],
        "user=kim pwd=hunter2": ["identifier", "password"],
        "user=kim\n \npwd=hunter2": [],
        "user=kim\n[other]\npwd=hunter2": [],
        "user=kim" + " " * 200 + "pwd=hunter2": ["identifier", "password"],
        "user=kim" + " " * 201 + "pwd=hunter2": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}\nhost: s3.invalid": [
            "access",
            "key",
            "endpoint",
        ],
        f"{FAKE_ACCESS_KEY_ID} secret={FAKE_SECRET_KEY}": ["access", "assign"],
        "https://git.invalid at 0123456789abcdef0123": ["hex"],
    }
    findings = collect_findings(spark, cases)
    assert [[span.kind for span in row] for row in findings] == list(cases.values())
    assert [(span.start, span.end, span.partner_start) for span in findings[3]] == [
        (0, 8, 9),
        (9, 20, 0),
    ]


def test_scan_matches_brute_force_on_random_texts(spark):
    fragments = [
        *(
            "token",
            "Api_Key",
            "PASSWD",
            "secret",
            "pwd",
            "user",
            "host",
            "=",
            " : ",
            "'",
            '"',
        ),
        *(
            " ",
            "\n",
            "\n\n",
            "\n[",
            "é",
            "😀",
            "\u212a",
            "ſecret=",
            "abcdef012345",
            "xyz",
            "AKIA",
        ),
        *(
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
            "https://a.invalid",
            "user=kim ",
            "pwd=abc1 ",
            "token=secret = ",
        ),
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    for text, findings in zip(
        texts, collect_findings(spark, texts, reach=30), strict=True
    ):
        assert [
            (span.kind, span.start, span.end) for span in findings
        ] == brute_force_spans(text, 30), text
        for span in findings:
            assert (
                text.encode()[span.byte_start : span.byte_end].decode()
                == text[span.start : span.end]
            )


def test_redacts_all_secrets_in_long_text(spark):
    text = "é user=kim pwd=hunter2 " * 20_000
    [redacted] = redact_secrets(documents(spark, [(1, text)]), "#").collect()
    assert redacted.text == "é # # " * 20_000


def test_redaction_preserves_edge_case_rows_and_extra_columns(spark):
    secret_text = '😀 token = "0123456789abcdef00" end'
    rows = [
        (1, secret_text),
        (1, secret_text),
        (1, "clean", "en", "web", 99),
        (None, secret_text),
        (2, None),
        (3, ""),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "secrets", "redacted")
    result = redact_secrets(input_df)
    redacted_text = '😀 [REDACTED]" end'
    assert result.dtypes == input_df.dtypes
    assert to_multiset(result.select("doc_id", "text", "n_chars")) == to_multiset(
        [
            (1, redacted_text, 17),
            (1, redacted_text, 17),
            (1, "clean", 99),
            (None, redacted_text, 17),
        ]
        + [(2, None, None), (3, "", None)]
    )
    scanned_row = scan_secrets(input_df).where("doc_id = 2").first()
    assert scanned_row.secrets == [] and all(
        scanned_row[name] == name for name in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_query_hashes_strong_spans_without_python_udfs(spark, tables, stored):
    expected = []
    for doc_id, text in stored("documents", "doc_id", "text"):
        spans = find_strong_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_strong, serialized_all = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in span_list)
            for span_list in (spans, brute_force_spans(text, 200))
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_strong.encode()).hexdigest(),
                serialized_all,
            )
        )
    result = secret_spans(spark, tables)
    assert to_multiset(result) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result)
    )
