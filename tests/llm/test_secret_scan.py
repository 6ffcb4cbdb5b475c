"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import random
import re
import string
import uuid

from paytally.llm.queries import RANK_FILE, secret_spans
from paytally.llm.secret_scan import find_secrets
from paytally.llm.vocabularies import read_ranks, get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_document_texts,
)

RANKS = read_ranks(get_vocabulary_path(RANK_FILE))
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def spans_by_form(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    rows = collect_sorted_by_id(
        find_secrets(make_documents_df(spark, texts, secrets="clash"), RANKS)
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def test_known_secret_patterns_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord = 'abcdef' and passwd:abcde",
        "token=token: abcdefgh",
        '"API_KEY":"' + "a1" * 12 + '" ' + "b" * 23,
        "AKIA" + "A" * 15 + " AKIAAKIA" + "1" * 24,
        "toKen=abcdefgh ſecret=abcdefgh secret\n=abcdefgh",
        generate_text(100_000, "far") + " secret=at-the-very-end",
    ]
    assert scan(spark, texts) == list(map(spans_by_form, texts))


def test_detects_random_strings_by_token_count(spark):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 64))
        )
        for _ in range(150)
    ]
    keys += [
        base64.b64encode(rng.randbytes(rng.randint(24, 48))).decode()
        for _ in range(150)
    ]
    keys += [f"sk_live_{key}" for key in keys[:50]]
    detected_spans = scan(spark, [f"é {key}, then more" for key in keys])
    assert sum(
        spans == [("random", 2, 2 + len(key))]
        for spans, key in zip(detected_spans, keys)
    ) >= 0.97 * len(keys)


def test_digests_identifiers_and_long_words_are_not_flagged_as_random(spark):
    texts = [
        hashlib.sha1(b"a").hexdigest().upper(),
        "commit/" + hashlib.sha256(b"b").hexdigest(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"c").digest()).decode(),
        str(uuid.UUID(bytes=hashlib.md5(b"d").digest())),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean MAX_RETRY_BACKOFF_MILLIS xml_http_request_handler",
        "/usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft 31415926535897932384626",
    ]
    assert scan(spark, texts) == list(map(spans_by_form, texts))


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []


def test_query_counts_and_hashes_spans(spark, shop_root):
    rows = collect_sorted_by_id(secret_spans(spark, shop_root))
    assert any(row.spans for row in rows)
    for row, text in zip(rows, read_document_texts(shop_root), strict=True):
        spans = spans_by_form(text)
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == kind for s in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert (row.spans, row.base_sha256) == (
            serialised_spans,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
