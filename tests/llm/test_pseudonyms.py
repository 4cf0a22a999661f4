import hashlib
import re
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCS_SCHEMA
from wearline.llm.pseudonyms import (
    DEMO_KEY,
    Pseudonymizer,
    pseudonymize,
    pseudonymized_documents,
)

# The key and all PII values in this module are synthetic or published examples.
KEY = "not a real key"
VALID_PII = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (212) 555-0147": "phone",
    "+1 (017) 555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "25/12/2020": "date",
    "Sam.Doe7@example.com": "email",
    "josé.garcía@example.com": "email",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "+49 (0)30 1234567": "phone",
    "3/4/1985": "date",
    "1985/03/12": "date",
    "12 MAR 1985": "date",
}
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "000-12-3456",
    "2023-02-29",
    "1.2.3.999",
    "1.2.3.4.5",
    "2.0",
]


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_is_valid_and_preserves_format(value):
    def to_format_mask(text: str) -> str:
        return re.sub(
            "[A-Z]",
            "A",
            re.sub("[a-z]", "a", re.sub("[ß-ÿ]", "é", re.sub(r"\d", "0", text))),
        )

    text = f"é ({value})."
    result = Pseudonymizer(KEY).rewrite(text)
    assert result["spans"] == [
        {"kind": VALID_PII[value], "start": 3, "end": 3 + len(value)}
    ]
    assert to_format_mask(result["text"]) == to_format_mask(text)
    assert (
        len({text, result["text"], Pseudonymizer("another key").rewrite(text)["text"]})
        == 3
    )
    assert Pseudonymizer(KEY, reverse=True).rewrite(result["text"]) == {
        "text": text,
        "spans": result["spans"],
    }


@pytest.mark.parametrize("value", INVALID_PII)
def test_invalid_value_is_unchanged(value):
    assert Pseudonymizer(KEY).rewrite(value) == {"text": value, "spans": []}


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(list(VALID_PII)),
    st.permutations(["24", "100", "7034", "EUR", "A", "hours"]),
)
def test_pseudonym_is_independent_of_trailing_text(value, words):
    pseudonymizer = Pseudonymizer(KEY)
    suffix = " ".join(words)
    rewritten = pseudonymizer.rewrite(f"pay {value} {suffix}")["text"]
    assert rewritten.startswith(f"pay {pseudonymizer.rewrite(value)['text']} ")
    # German phone numbers vary in length, so trailing digits may be parsed as part of the number.
    assert rewritten.endswith(suffix) or value.startswith("+49")


def test_permute_matches_reference_feistel_network():
    def encrypt(number):
        halves = [number // 13, number % 13]
        for round_no in range(10):
            digest = hashlib.blake2b(
                f"t|13|{round_no}|{halves[-1]}".encode(),
                key=hashlib.sha256(KEY.encode()).digest(),
            )
            halves.append((halves[-2] + int(digest.hexdigest(), 16)) % 13)
        number = 13 * halves[-2] + halves[-1]
        return number if number < 150 else encrypt(number)

    assert [
        Pseudonymizer(KEY).permute([n], [range(150)], "t")[0] for n in range(150)
    ] == list(map(encrypt, range(150)))


def test_month_name_dates_match_iso_dates_and_spans_track_length_changes():
    pseudonymizer = Pseudonymizer(KEY)
    text = "12 March 1985, or March 12, 1985, or 1985-03-12"
    expected_date = date.fromisoformat(pseudonymizer.date("1985-03-12"))
    result = pseudonymizer.rewrite(text)
    replacements = [
        result["text"][span["start"] : span["end"]] for span in result["spans"]
    ]
    assert replacements == [
        f"{expected_date:%d %B %Y}",
        f"{expected_date:%B %d, %Y}",
        str(expected_date),
    ]
    assert Pseudonymizer(KEY, reverse=True).rewrite(result["text"])["text"] == text


def test_pseudonyms_are_consistent_across_formats_and_collision_free():
    pseudonymizer = Pseudonymizer(KEY)
    assert pseudonymizer.card("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymizer.card("4111111111111111")
    assert pseudonymizer.phone("+1 212 555 0147")[3:] == pseudonymizer.phone(
        "212.555.0147"
    ).replace(".", " ")
    assert (
        pseudonymizer.date("1999-12-31").split("-")
        == pseudonymizer.date("31.12.1999").split(".")[::-1]
    )
    assert (
        len(
            {
                pseudonymizer.date(str(date(2000, 1, 1) + timedelta(days)))
                for days in range(2000)
            }
        )
        == 2000
    )
    assert sorted(
        pseudonymizer.permute([value], [range(150)], "test")[0] for value in range(150)
    ) == list(range(150))


def test_day_first_and_month_first_dates_are_consistent_distinct_and_reversible():
    pseudonymizer = Pseudonymizer(KEY)
    depseudonymizer = Pseudonymizer(KEY, reverse=True)
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(366)]
    values = sorted(
        {
            day.strftime(date_format)
            for day in days
            for date_format in ("%d/%m/%Y", "%m/%d/%Y")
        }
    )
    assert [
        depseudonymizer.date(pseudonymizer.date(value)) for value in values
    ] == values
    assert (
        pseudonymizer.date("25/12/2020").split("/")
        == pseudonymizer.date("2020-12-25").split("-")[::-1]
    )


def test_edge_case_rows_preserve_order_and_columns(spark):
    long_text = "word " * 200_000 + "7" * 50_000 + " "
    texts = [
        None,
        "",
        "plain",
        "on 2024-02-29",
        "on 2024-02-29",
        long_text + "2024-02-29",
    ]
    docs_df = spark.createDataFrame(
        [(None, text) for text in texts], DOCS_SCHEMA
    ).withColumn("pii_spans", lit(1))
    pseudonym = Pseudonymizer(KEY).date("2024-02-29")
    assert [
        (row.text, len(row.pii_spans)) for row in pseudonymize(docs_df, KEY).collect()
    ] == [
        (text and text.replace("2024-02-29", pseudonym), int("2024" in (text or "")))
        for text in texts
    ]
    assert pseudonymize(docs_df.limit(0), KEY).collect() == []


def test_sample_documents_round_trip_with_same_key(spark, sample_dir, tmp_path):
    original = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    pseudonymized_df = pseudonymized_documents(spark, sample_dir)
    rows = pseudonymized_df.collect()
    assert all(
        (row.text != original[row.doc_id]) == (row.n_replaced > 0) for row in rows
    )
    assert {span.kind for row in rows for span in row.pii_spans} == {
        "card",
        "email",
        "ip",
        "phone",
    }
    assert (
        dict(
            pseudonymize(pseudonymized_df, DEMO_KEY, reverse=True)
            .select("doc_id", "text")
            .collect()
        )
        == original
    )
    with pytest.raises(ValueError, match="secret"):
        pseudonymized_documents(spark, sample_dir, str(tmp_path))
