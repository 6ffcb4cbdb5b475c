"""All PII in this file is synthetic test data."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from paytally.llm.pseudonyms import feistel_permute, pseudonymise
from paytally.llm.queries import pii_pseudonyms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_document_texts,
)
from tests.support.tables import executed_plan

PII_VALUES = {
    "email": ["Jo.Doe+7@example.com", "jo.doe+7@example.com", "a_b@mail.example.org"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "6011000000000000001",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "FR1420041010050500013M02606",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001", "667-01-0001"],
    "ip": ["192.0.2.17", "255.255.255.255", "10.20.30.40"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "29/02/2020",
        "2020/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "phone": [
        "+1 (212) 555-0142",
        "212-555-0142",
        "+12125550142",
        "+44 20 7946 0958",
        "+1 (012) 555-0142",
    ],
}
PII_NEAR_MISSES = [
    "4111111111111112 9111111111111110 41111111111111110000 a4111111111111111",
    "000-12-3456 666-12-3456 123-00-4567 DE88370400440532013000",
    "256.1.1.1 1.2.3 1.2.3.4.5 01.2.3.4 version 2.0.",
    "2023-02-30 31.04.2020 13/13/2020 1899-12-31",
    "3.4111111111111111 12345 +5 @handle user@localhost",
    "1" * 50_000 + " " + "a." * 50_000 + "@",
]


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Return pseudonyms by PII kind, extracted from documents that contain each value twice."""
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    rows = collect_sorted_by_id(
        pseudonymise(
            make_documents_df(
                spark, [f"é {value}. Again: {value}" for _, value in cases]
            ),
            "key",
        )
    )
    pseudonyms_by_kind = {kind: [] for kind in PII_VALUES}
    for (kind, value), row in zip(cases, rows, strict=True):
        pseudonym = row.text[-len(value) :]
        assert (row.text, row.pii_kinds) == (
            f"é {pseudonym}. Again: {pseudonym}",
            [kind, kind],
        )
        assert pseudonym != value and shape(pseudonym) == shape(value)
        pseudonyms_by_kind[kind].append(pseudonym)
    return pseudonyms_by_kind


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(
        passes_luhn(card) and card[0] == original[0]
        for card, original in zip(pseudonyms["card"], PII_VALUES["card"])
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in pseudonyms["ssn"]
    )
    for iban in (pseudonym.replace(" ", "") for pseudonym in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip"]))
    assert all(
        1900 <= date.fromisoformat(pseudonym).year <= 2099
        for pseudonym in pseudonyms["date"][-2:]
    )
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", pseudonyms["phone"][0])
    assert pseudonyms["phone"][3].startswith("+44 ") and pseudonyms["email"][
        0
    ].endswith("@example.com")


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms):
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d"]
    assert (
        len(
            {datetime.strptime(*pair) for pair in zip(pseudonyms["date"], date_formats)}
        )
        == 1
    )
    assert (
        len({re.sub(r"\D", "", phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    )
    assert pseudonyms["card"][0] == pseudonyms["card"][1].replace(" ", "")
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    rows = collect_sorted_by_id(
        pseudonymise(
            make_documents_df(spark, [values[0] for values in PII_VALUES.values()]),
            "another key",
        )
    )
    assert all(row.text != pseudonyms[kind][0] for row, kind in zip(rows, PII_VALUES))


@pytest.mark.parametrize("high, low", [(17, 4297), (10, 100), (1, 10)])
def test_feistel_network_is_a_permutation(spark, high, low):
    permuted = (
        spark.range(high * low)
        .select(feistel_permute(F.col("id"), high, low, F.lit("key")))
        .toArrow()[0]
        .to_pylist()
    )
    assert sorted(permuted) == list(range(high * low)) != permuted


def test_email_pseudonyms_do_not_collide(spark):
    addresses = [
        f"{letter}{digit}@example.com"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for digit in range(10)
    ]
    assert (
        sorted(
            pseudonymise(make_documents_df(spark, [" ".join(addresses)]), "key")
            .first()
            .text.split()
        )
        == addresses
    )


def test_preserves_non_pii_text_and_uses_no_python_udfs(spark):
    texts = EDGE_CASE_TEXTS + PII_NEAR_MISSES
    result_df = pseudonymise(
        make_documents_df(spark, texts, pii_kinds="clash", other="stays"), "key"
    )
    assert [row[1:] for row in collect_sorted_by_id(result_df)] == [
        (text, [], "stays") for text in texts
    ]
    assert "Python" not in executed_plan(result_df)


def test_replaces_adjacent_values_at_end_of_long_text(spark, pseudonyms):
    def build_text(values_by_kind):
        return f"{generate_text(100_000, 1)} {' '.join(values[0] for values in values_by_kind.values())} {values_by_kind['date'][0]}T10:00"

    row = pseudonymise(
        make_documents_df(spark, [build_text(PII_VALUES)]), "key"
    ).first()
    assert (row.text, row.pii_kinds) == (build_text(pseudonyms), [*PII_VALUES, "date"])


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(make_documents_df(spark, []), "key").collect() == []


def test_query_removes_pii_from_stored_documents(spark, shop_root):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b|\b[2-6]\d{15}\b"
    )
    for row, text in zip(
        collect_sorted_by_id(pii_pseudonyms(spark, shop_root)),
        read_document_texts(shop_root),
        strict=True,
    ):
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert (row.n_pii, len(row.text), row.text == text) == (
            len(values),
            len(text),
            not values,
        )
        assert not any(value in row.text for value in values)
