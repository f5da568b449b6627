"""Pseudonyms are format-preserving, consistent and reversible. All personal data and keys here are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tickloom.llm.feistel import Cipher, Permutation
from tickloom.llm.pseudonyms import pseudonymise, depseudonymise

KEY = b"a key made up for these tests"

VALID_IDENTIFIERS = {
    "4111 1111 1111 1111": "card",
    "4111-1111-1111-1111": "card",
    "4111111111111111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "29/02/2020": "date",
    "Jo.Doe42@mail.example.com": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-45-6789",
    "256.1.1.1",
    "2021-02-29",
    "v1.2.3.4.5",
    "4.0",
]


def get_pseudonyms(spark, values, key=KEY) -> dict[str, str]:
    rows = (
        pseudonymise(
            make_documents_df(spark, [f"é ({value}), then." for value in values]), key
        )
        .orderBy("doc_id")
        .collect()
    )
    return {value: row.text[3:-8] for value, row in zip(values, rows)}


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_a_permutation_and_cipher_has_no_fixed_points(size):
    permutation = Permutation(KEY, "numbers", size)
    ciphertexts = [permutation.encrypt(value) for value in range(size)]
    assert (
        sorted(ciphertexts)
        == [permutation.decrypt(ciphertext) for ciphertext in ciphertexts]
        == list(range(size))
    )
    pseudonyms = [Cipher(KEY).number("numbers", value, size) for value in range(size)]
    assert sorted(pseudonyms) == list(range(size))
    assert size == 1 or all(
        pseudonym != original for original, pseudonym in enumerate(pseudonyms)
    )


def test_pseudonyms_are_valid_values_of_the_same_format(spark):
    pseudonyms = get_pseudonyms(spark, VALID_IDENTIFIERS)
    assert all(
        pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        for value in VALID_IDENTIFIERS
    )
    assert passes_luhn(pseudonyms["4111111111111111"])
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert IPv4Address(pseudonyms["192.0.2.17"])

    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert datetime.strptime(pseudonyms["29.02.2020"], "%d.%m.%Y").date() == day
    assert datetime.strptime(pseudonyms["02/29/2020"], "%m/%d/%Y").date() == day

    other_key_pseudonyms = get_pseudonyms(spark, VALID_IDENTIFIERS, KEY + b"!")
    assert all(
        other_key_pseudonyms[value] != pseudonyms[value] for value in VALID_IDENTIFIERS
    )


def test_textual_and_numeric_dates_get_consistent_pseudonyms(spark):
    pseudonyms = get_pseudonyms(
        spark, ["2020-03-05", "5 March 2020", "March 5, 2020", "30 February 2020"]
    )
    day = date.fromisoformat(pseudonyms["2020-03-05"])
    assert list(pseudonyms.values())[1:] == [
        f"{day.day} {day:%B %Y}",
        f"{day:%B} {day.day}, {day.year}",
        "30 February 2020",
    ]


def test_detects_card_number_after_another_digit_group(spark):
    standalone, with_year_prefix = get_pseudonyms(
        spark, ["4111 1111 1111 1111", "2023 4111 1111 1111 1111"]
    ).values()
    assert with_year_prefix == f"2023 {standalone}"


def test_credentials_keep_their_name_and_alphabet_and_can_be_restored(spark):
    # Both credentials are synthetic test values.
    hex_secret = "0123456789abcdef0123"
    mixed_secret = "0000-1111-2222-z"
    non_credentials = [
        hex_secret,
        "token = next_token_in_the_stream",
        "secret: " + "-" * 20,
        "token = a1",
    ]
    texts = [
        f'token = "{hex_secret}"',
        f"API_KEY={hex_secret.upper()}",
        f'"password": "{mixed_secret}"',
        *non_credentials,
    ]
    pseudonymised_df = pseudonymise(make_documents_df(spark, texts), KEY)
    rows = pseudonymised_df.orderBy("doc_id").collect()
    pseudonyms = [
        row.text[span.start : span.end] for row in rows for span in row.replaced
    ]
    assert [row.text for row in rows] == [
        f'token = "{pseudonyms[0]}"',
        f"API_KEY={pseudonyms[0].upper()}",
        f'"password": "{pseudonyms[2]}"',
        *non_credentials,
    ]
    assert int(pseudonyms[0], 16) != int(hex_secret, 16) and shape(
        pseudonyms[0]
    ) == shape(hex_secret)
    assert pseudonyms[2] != mixed_secret and shape(pseudonyms[2]) == shape(mixed_secret)
    assert [
        row.text
        for row in depseudonymise(pseudonymised_df, KEY).orderBy("doc_id").collect()
    ] == texts


def test_invalid_identifiers_are_unchanged(spark):
    assert get_pseudonyms(spark, INVALID_IDENTIFIERS) == {
        value: value for value in INVALID_IDENTIFIERS
    }


def test_reports_replaced_spans_and_round_trips_text(spark):
    text = f"{generate_text(1, 100_000)} 😀 " + "; ".join(
        [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    )
    pseudonymised_df = pseudonymise(make_documents_df(spark, [text]), KEY)
    assert {
        text[span.start : span.end]: span.kind
        for span in pseudonymised_df.first().replaced
    } == VALID_IDENTIFIERS
    assert depseudonymise(pseudonymised_df, KEY).first().text == text


def test_replaces_only_selected_kinds_and_rejects_short_keys(spark):
    row = pseudonymise(
        make_documents_df(spark, ["192.0.2.17 on 2020-02-29"]), KEY, kinds=["date"]
    ).first()
    assert row.text.startswith("192.0.2.17 on ") and [
        span.kind for span in row.replaced
    ] == ["date"]
    with pytest.raises(ValueError, match="key"):
        pseudonymise(make_documents_df(spark, []), b"short")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "1" * 100_000, "a." * 50_000 + "@", "@" * 1000]
    assert [
        (row.text, row.replaced)
        for row in pseudonymise(make_documents_df(spark, texts), KEY).collect()
    ] == [(text, []) for text in texts]
    docs_df = with_passthrough_columns(
        make_documents_df(spark, ["192.0.2.17"] * 3, [None, 7, 7]), "result", "replaced"
    )
    rows = pseudonymise(docs_df, KEY).collect()
    assert (
        len(rows) == 3
        and len({row.text for row in rows}) == 1
        and has_passthrough_columns(rows, "result")
    )
    assert pseudonymise(make_documents_df(spark, []), KEY).count() == 0
