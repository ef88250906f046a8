import hashlib
import re
from collections import Counter
from dataclasses import replace

from rampside.llm.queries import secret_scan
from rampside.llm.secret_scan import BASE_RULES, SecretLedger
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, read_table_rows
from tests.support import rows_to_dict, frame

# All credentials in this file are fake test values.
HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f'😀é token = "{HEX_TOKEN}" and {AWS_ACCESS_KEY}, {AWS_ACCESS_KEY[:-1]}',
    "token=token:abcdefg PassWD':  'abcdef API_key=abcde toKen=abcdefg ſecret=abcdefg",
    f"{HEX_TOKEN[:23]} {HEX_TOKEN[:24]}G{HEX_TOKEN} apikey={AWS_ACCESS_KEY}",
]
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_scan(doc_id, text, *_):
    findings = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = Counter(kind for _, _, kind, _ in findings)
    return (
        doc_id,
        *(counts[k] for k in REFERENCE_RULES),
        hashlib.sha256(spans.encode()).hexdigest(),
    )


def test_base_rule_findings_match_reference(spark, corpus_folder):
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *enumerate(TEXTS * 2),
        *EDGE_CASE_ROWS,
    ]
    rows += [(None, TEXTS[0])] * 2
    result_df = secret_scan(spark, corpus_folder(rows))
    assert to_multiset(result_df.drop("spans")) == Counter(
        reference_secret_scan(*row) for row in rows
    )


def test_additional_rules_report_spans(spark, tmp_path):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----",
        "see ftp://ann:madeup@host",
        "ghp_" + "X" * 36,
    ]
    result_df = SecretLedger(spark, tmp_path).scan(
        documents(spark, list(enumerate(texts)))
    )
    assert rows_to_dict(result_df, "doc_id", "findings") == {
        0: [(0, 31, "private_key")],
        1: [(7, 21, "url_password")],
        2: [(0, 40, "github_token")],
    }


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    def scan(rows, rules):
        ledger = SecretLedger(spark, tmp_path)
        versions_df = frame(spark, "path string, commit int, text string", rows)
        key_cols = ("path", "commit")
        actual = rows_to_dict(
            ledger.scan(versions_df, key_cols, rules), key_cols, "findings"
        )
        return actual, ledger.entries().selectExpr("sum(size(scanned))").first()[0]

    history = [("a", 1, HEX_TOKEN), ("b", 1, HEX_TOKEN), ("a", 2, "mended")]
    actual, scan_count = scan(history, BASE_RULES)
    assert scan_count == 2 * 3
    assert actual == {
        ("a", 1): [(0, 32, "hex")],
        ("b", 1): [(0, 32, "hex")],
        ("a", 2): [],
    }

    history += [("c", 3, HEX_TOKEN), ("c", 4, AWS_ACCESS_KEY)]
    actual, scan_count = scan(history, BASE_RULES)
    assert scan_count == 3 * 3 and actual["c", 3] == [(0, 32, "hex")]

    actual, scan_count = scan(
        history, [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]
    )
    assert scan_count == 3 * 4
    assert {key for key, findings in actual.items() if findings} == {("c", 4)}
