import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.feistel import FeistelCipher
from tallyhouse.llm.jobs import PSEUDONYM_KEY_CONF, pseudonymised_documents
from tallyhouse.llm.pseudonyms import pseudonymise, pseudonymise_text
from tallyhouse.llm.tables import read_corpus_table
from tests import support
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

# The key and all personal data in this file are synthetic test data.
KEY = b"test key"
CIPHER = FeistelCipher(KEY)
DECIPHER = FeistelCipher(KEY, inverse=True)
VALUES = {
    "email": ["Ann.Lee_78@mail3.example.com"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ipv4": ["192.0.2.17", "9.255.100.0"],
    "date": ["2000-02-29", "1900/01/01", "31.12.2099", "12/31/1987"],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (555) 555-0157",
        "555-555-0157",
        "(555) 555-0157",
        "+44 20 7946 0958",
        "+4930123456",
    ],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "account": ["4111111111111112"],
}


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 7, 10, 365, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    permuted = [CIPHER.number(value, size, "t") for value in range(size)]
    assert (
        sorted(permuted)
        == [DECIPHER.number(value, size, "t") for value in permuted]
        == list(range(size))
    )


def test_permutation_depends_on_key_and_tweak():
    ciphers = [(CIPHER, "a"), (CIPHER, "b"), (FeistelCipher(b"other"), "a")]
    assert len({cipher.number(5, 10**12, tweak) for cipher, tweak in ciphers}) == 3


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in VALUES.items() for value in values],
)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"é😀 {value}. End"
    pseudonymised, spans = pseudonymise_text(CIPHER, text)
    assert spans == [(3, 3 + len(value), kind)]
    assert value not in pseudonymised and shape(pseudonymised) == shape(text)
    assert pseudonymise_text(DECIPHER, pseudonymised) == (text, spans)


def test_pseudonyms_are_consistent_across_formats():
    def encrypt(value):
        return pseudonymise_text(CIPHER, value)[0]

    assert encrypt("4111 1111 1111 1111").replace(" ", "") == encrypt(
        "4111111111111111"
    )
    assert encrypt("+1 (555) 555-0157")[-8:] == encrypt("555-555-0157")[-8:]
    assert encrypt("ANN@EXAMPLE.COM").lower() == encrypt("ann@example.com")
    assert f"{dt.date.fromisoformat(encrypt('1987-12-31')):%d.%m.%Y}" == encrypt(
        "31.12.1987"
    )


def test_invalid_values_are_unchanged():
    text = "2001-02-29 1.2.3.256 1.2.3.4.5 000-12-3456 1700000000001 GB00WEST12345698765432 3.1415926535897932 42 a@b"
    assert pseudonymise_text(CIPHER, text) == (text, [])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*sum(VALUES.values(), []), "word", "12", "@", "2001-02-29"])
    ),
    st.binary(min_size=1),
)
def test_mixed_values_round_trip(values, key):
    text = ", ".join(values)
    assert (
        pseudonymise_text(
            FeistelCipher(key, inverse=True),
            pseudonymise_text(FeistelCipher(key), text)[0],
        )[0]
        == text
    )


def test_pseudonymised_corpus_round_trips_and_leaks_no_pii(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with support.settings(spark, {PSEUDONYM_KEY_CONF: KEY.decode()}):
        restored = pseudonymise(
            pseudonymised_documents(spark, data_dir), KEY, inverse=True
        ).collect()
    originals = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert {row.doc_id: row.pseudonymised for row in restored} == originals
    pii_pattern = re.compile(
        r"[a-z.0-9]+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    pii_matches = [
        (value, row.text)
        for row in restored
        for value in pii_pattern.findall(originals[row.doc_id])
    ]
    assert len(pii_matches) > 50 and not any(
        value in text for value, text in pii_matches
    )


def test_handles_edge_case_rows(spark):
    ip_address = "192.0.2.17"
    padding = "a.1-" * 300_000
    rows = [
        (None, ip_address),
        (1, None),
        (2, ""),
        (3, ip_address),
        (3, ip_address),
        (4, f"{padding} {ip_address}"),
    ]
    result_df = pseudonymise(
        with_conflicting_columns(documents(spark, rows), "pii"), KEY
    )
    expected = [
        (
            doc_id,
            (text or "").replace(ip_address, pseudonymise_text(CIPHER, ip_address)[0]),
        )
        for doc_id, text in rows
    ]
    support.assert_same_rows(result_df.select("doc_id", "pseudonymised"), expected)
    assert_columns_preserved(result_df)
