"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import array_size, lit

from pitchmart.llm.queries import secret_findings
from pitchmart.llm.secret_scan import MAX_LINK_DISTANCE, redact_secrets, scan_secrets
from tests.llm.samples import documents, collect_by_doc_id
from tests.support import collect_multiset, get_executed_plan, collect_tuples

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0Key/" * 4
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_strong_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def whole_matches(text):
    return find_strong_spans(text, group=0)


def test_strong_spans_match_python_regex(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "abc",
        "0f" * 6,
    ]
    texts = [
        None,
        "",
        *(
            "".join(rng.choices([*fragments, "AKIA", FAKE_ACCESS_KEY_ID], k=25))
            for _ in range(1500)
        ),
    ]
    scanned_df = scan_secrets(documents(spark, texts))
    actual = [
        [tuple(span[:3]) for span in spans if span.strong]
        for spans in collect_by_doc_id(scanned_df, "secrets")
    ]
    assert actual == [find_strong_spans(text) for text in texts]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"{FAKE_SECRET_KEY} alone": [],
        "user=madeup at https://db.example.com/x": [],
        f"user={FAKE_SECRET_KEY.replace('/', '')}": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * MAX_LINK_DISTANCE}{FAKE_SECRET_KEY}": [
            FAKE_ACCESS_KEY_ID,
            FAKE_SECRET_KEY,
        ],
        f"{FAKE_SECRET_KEY}{' ' * (MAX_LINK_DISTANCE + 1)}{FAKE_ACCESS_KEY_ID}": [
            FAKE_ACCESS_KEY_ID
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [FAKE_ACCESS_KEY_ID],
        "[a]\nuser=madeup\n[b]\npassword=not-real\nhost 10.0.0.1:5432": [
            "not-real",
            "10.0.0.1:5432",
        ],
        "😀 login: madeup, secret: not-real": ["madeup", "not-real"],
        "see db://me:pw@db.example.com.": ["db://me:pw@db.example.com", "me", "pw"],
    }
    findings = collect_by_doc_id(scan_secrets(documents(spark, list(cases))), "secrets")
    assert {
        text: [text[span.start : span.end] for span in spans]
        for text, spans in zip(cases, findings)
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    texts = [
        f"é token = '{'ab' * 20}' 😀 {FAKE_ACCESS_KEY_ID}",
        "token=short",
        None,
        "",
        "clean",
    ]
    redacted_df = redact_secrets(
        documents(spark, texts).withColumn("n", lit(-1)), length="n", mask="#"
    )
    assert sorted(collect_tuples(redacted_df)) == [
        (0, "é token = '#' 😀 #", 17),
        *((n, texts[n], -1) for n in range(1, 5)),
    ]


def test_redacts_long_text_with_many_credentials(spark):
    docs_df = documents(spark, ["é user=madeup password=not-real\n" * 20_000])
    assert collect_by_doc_id(redact_secrets(docs_df, mask="#"), "text") == [
        "é user=# password=#\n" * 20_000
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, [FAKE_ACCESS_KEY_ID, FAKE_ACCESS_KEY_ID, "clean"], [None] * 3
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("serial", "doc", "secrets")}
    )
    counts_df = scan_secrets(docs_df).select("serial", "doc", array_size("secrets"))
    assert collect_multiset(counts_df) == {
        ("serial", "doc", 1): 2,
        ("serial", "doc", 0): 1,
    }
    assert collect_multiset(redact_secrets(docs_df, mask="#")) == collect_multiset(
        docs_df.replace(FAKE_ACCESS_KEY_ID, "#")
    )
    assert (
        collect_tuples(scan_secrets(docs_df.limit(0)))
        == collect_tuples(redact_secrets(docs_df.limit(0)))
        == []
    )


def test_assignment_finding_includes_key_name(spark, tmp_path):
    docs_df = documents(
        spark, [f"😀 Token = '{'ab' * 12}' user=madeup apikey:{FAKE_ACCESS_KEY_ID}"]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    base_sha256 = hashlib.sha256(
        b"assign:2:35,hex:11:35,assign:49:76,access:56:76"
    ).hexdigest()
    spans = "assign:2:35,hex:11:35,user:42:48,assign:49:76,access:56:76"
    assert collect_tuples(secret_findings(spark, str(tmp_path))) == [
        (0, 2, 1, 1, base_sha256, spans)
    ]
