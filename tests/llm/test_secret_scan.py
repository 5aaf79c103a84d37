"""Tests for secret scanning. All keys, passwords and digests in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from leafleague.llm import scan_secrets
from leafleague.llm.secret_scan import with_secret_spans
from tests.llm.corpus import documents, save_corpus, read_texts, with_clashing_columns
from tests.support import collect_sorted

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
KEY = "q7ZxV2mKp9LwR4tYb8NcJ3hG"


def reference_scan(text):
    spans = sorted(
        (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
        for pattern_idx, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == pattern_idx for span in spans) for pattern_idx in range(3)]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_known_patterns_match_reference_without_false_positives(spark, any_corpus):
    assert collect_sorted(scan_secrets(spark, any_corpus)) == [
        (doc_id, *reference_scan(text), 0)
        for doc_id, text in sorted(read_texts(any_corpus).items())
    ]


def test_reports_expected_spans(spark, tmp_path):
    cases = {
        '😀 "API_Key" : "hunter2"': "assign:3:22",
        "token=12345 token=123456": "assign:12:24",
        "secret=token: longenough": "",
        "to\u212aen=abcdefgh \u017fecret=abcdefgh": "",
        f"AKIA{'A' * 15} AKIA{'A' * 16}": "access:20:40",
        f"{'a' * 23} {'a' * 24}": "hex:24:48",
        f"passwd={'0f' * 12}": "assign:0:31,hex:7:31",
        f"é Bearer {KEY}.": "random:9:33",
        f"token={KEY}": "assign:0:30",
        f"/services/notifications/incoming/{KEY}/messages": "random:33:57",
        f"production_database_service_account_{KEY}": "random:36:60",
        f"/3f2504e0-4f89-41d3-9a0c-0305e82c3301/{KEY}": "random:38:62",
    }
    result_df = scan_secrets(spark, save_corpus(tmp_path, documents=enumerate(cases)))
    assert collect_sorted(result_df, "doc_id", "spans") == list(
        enumerate(cases.values())
    )


def test_detects_random_keys_in_unknown_formats(spark):
    rng = random.Random(0)
    alnum = string.ascii_letters + string.digits
    alphabets = [alnum, alnum + "+/", alnum + "-_", string.ascii_uppercase + "234567"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in alphabets * 100
    ]
    result_df = with_secret_spans(
        documents(spark, [f"use {key} to log in" for key in keys])
    )
    assert result_df.filter("size(secrets) = 1").count() >= 0.95 * len(keys)


@pytest.mark.parametrize(
    ("signs", "shortest", "longest", "share"),
    [
        ("", 16, 19, 0.95),
        ("", 8, 15, 0.9),
        ("!$#%", 16, 32, 0.9),
        ("!$#%", 8, 15, 0.85),
    ],
)
def test_detects_short_keys_and_passwords_with_symbols(
    spark, signs, shortest, longest, share
):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + signs
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(shortest, longest)))
        for _ in range(400)
    ]
    result_df = with_secret_spans(
        documents(spark, [f"use {key} to log in" for key in keys])
    )
    rows = collect_sorted(result_df, "doc_id", "secrets")
    assert sum(
        spans == [("random", 4, 4 + len(keys[doc_id]))] for doc_id, spans in rows
    ) >= share * len(keys)


def test_reports_expected_spans_for_short_and_punctuated_strings(spark, tmp_path):
    cases = {
        f"é ({KEY[:16]}).": "random:3:19",
        f"/services/notifications/{KEY[:16]}/messages": "random:24:40",
        '{"login":"Xk7$pQ2!vB9#"}': "random:10:22",
        "password=Xk7$pQ2!vB9#": "random:9:21",
        "x7Q;z{K2m,9vB": "random:0:13",
        f"{KEY}!x9Q#": "random:0:29",
        f"{KEY},{KEY}": "random:0:24,random:25:49",
        f"token={KEY[:16]}": "assign:0:22",
        f"etag: {KEY[:16]} md5-{KEY[:12]}/{KEY[:12]}": "",
        "x[i]=y[j]+1 $1,234.56 v1.2.3-rc1 %Y-%m-%dT%H:%M:%S 10.0.0.1:8080": "",
        "jo.x99@example.org iPhone15Pro 0xDEADBEEF 3f2504e0 cheap$$$ WHAT?!?!": "",
    }
    result_df = scan_secrets(spark, save_corpus(tmp_path, documents=enumerate(cases)))
    assert collect_sorted(result_df, "doc_id", "spans") == list(
        enumerate(cases.values())
    )


def test_ignores_digests_and_identifiers(spark):
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        "/orders/3f2504e0-4f89-41d3-9a0c-0305e82c3301/lines",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        f"sha384-{KEY}{KEY}",
        f"sha512-{KEY}/{KEY}",
        f"/releases/download/{hashlib.sha256(b'x').hexdigest().upper()}/archive",
        "/wiki/Donaudampfschifffahrtsgesellschaft/AbstractSingletonProxyFactoryBean",
        f"checksum: {KEY}",
        f"data:image/png;base64,{KEY}",
        "AbstractSingletonProxyFactoryBean",
        "x86_64-pc-linux-gnu/lib/gcc/v12",
        "XDG_VTNR_QT_QPA_GTK3_RC",
        "2031-04-05T06-07-08Z_0001",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    docs_df = with_clashing_columns(documents(spark, non_secrets)).selectExpr(
        "*", "1 AS secrets"
    )
    result_df = with_secret_spans(docs_df.union(docs_df))
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df, "text", "secrets") == [
        (text, []) for text in sorted(2 * non_secrets)
    ]
