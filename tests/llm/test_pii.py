"""Tests for PII pseudonymization. All people, numbers and credentials here are fictitious."""

import ipaddress
import re
import time

import pyarrow as pa
import pytest

from moundline.llm.pii import replace_personal_data
from moundline.llm.pii_entities import (
    GIVEN_NAMES,
    find_mentions,
    iban_check_digits,
    luhn_check_digit,
)
from moundline.llm.pii_surrogates import (
    FORMAT_PRESERVING_ATTEMPTS,
    format_surrogate,
    generate_surrogate,
    script_of,
)
from tests.llm.support import make_documents, generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows

SAMPLES = [
    ("write to Jo.Doe+7@mail.example.com.", "email", "Jo.Doe+7@mail.example.com"),
    ("call +1 (212) 555-0142 2024", "phone", "(212) 555-0142"),
    ("call +49 30 5550 1234.", "international_phone", "49 30 5550 1234"),
    ("from 203.0.113.9.", "ipv4", "203.0.113.9"),
    ("from 2001:db8::8a2e:370:7334", "ipv6", "2001:db8::8a2e:370:7334"),
    ("card 4111 1111 1111 1111", "card", "4111 1111 1111 1111"),
    ("card 378282246310005", "card", "378282246310005"),
    ("number 000-12-3456", "ssn", "000-12-3456"),
    ("pay GB82 WEST 1234 5698 7654 32 now", "iban", "GB82 WEST 1234 5698 7654 32"),
    ('my_api_key = "00aa11bb22cc33dd"', "secret", "00aa11bb22cc33dd"),
    ("at 4021B Old Quorvane Road, upstairs", "address", "4021B Old Quorvane Road"),
    ("key ghp_MadeUpMadeUpMadeUp00", "secret", "MadeUpMadeUpMadeUp00"),
]


def find_pii_mentions(text):
    mentions = find_mentions(pa.array([text]))[0].as_py()
    return [
        (mention["kind"], text[mention["start"] : mention["end"]])
        for mention in mentions
    ]


def pseudonymize_texts(spark, texts, secret="made up"):
    rows = sorted(
        replace_personal_data(make_documents(spark, enumerate(texts)), secret).collect()
    )
    surrogates = [
        [row.text[span.start : span.end] for span in row.replaced] for row in rows
    ]
    return [row.text for row in rows], surrogates


@pytest.mark.parametrize("text, kind, written", SAMPLES)
def test_detects_each_pii_type(text, kind, written):
    assert find_pii_mentions(text) == [(kind, written)]


def test_ignores_ordinary_numbers_and_capitalized_words():
    text = "On 2024-05-01 at 12:30:45, New York sold 1234567890123 of v1.2.3.4.5."
    assert find_pii_mentions(text) == find_pii_mentions("The token: expired.") == []


@pytest.mark.parametrize(
    "written, again, shape",
    [
        (
            "12 Mary Quorvane Street",
            "12 Mary Quorvane St",
            r"[1-9]\d( [A-Z][a-z]+){2} St(reet)?",
        ),
        (
            "7 bis, rue de l'Ozère",
            "7 Rue de l’Ozère",
            r"[1-9]( bis,)? [Rr]ue de l.[A-Z][a-z]{4}",
        ),
        (
            "Calle del Zaquí, 48",
            "Calle Zaquí 48",
            r"Calle (del )?[A-Z][a-z]{4},? [1-9]\d",
        ),
        ("Quorvanstraße 5a", "Quorvanstr. 5a", r"[A-Z][a-z]{6}str(aße|\.) [1-9][a-z]"),
        (
            "ул. Заквила, д. 9",
            "улица Заквила 9",
            r"ул(\.|ица) [А-Я][а-я]{6}(, д\.)? [1-9]",
        ),
    ],
)
def test_address_variants_resolve_to_one_entity_and_preserve_format(
    written, again, shape
):
    mentions = find_mentions(pa.array([f"({written}).", again])).to_pylist()
    [value] = {mention["value"] for [mention] in mentions}
    surrogate = generate_surrogate(b"key", "address", value, 0)
    assert (
        len(generate_surrogate(b"key", "address", value, FORMAT_PRESERVING_ATTEMPTS))
        == len(value) + 1
    )
    for original in (written, again):
        formatted = format_surrogate("address", surrogate, original)
        assert find_pii_mentions(f"({original}).") == [("address", original)]
        assert formatted != original and re.fullmatch(shape, formatted)


def test_ignores_street_without_house_number():
    assert (
        find_pii_mentions(
            "In 3 days Wall Street fell. Der Ausweg 2024, 12 rue, Plaza Mayor 10:30."
        )
        == []
    )


@pytest.mark.parametrize(
    "piece",
    [
        "token=",
        "a.",
        "a@",
        "1 ",
        "1.",
        "+1",
        "Mr. ",
        "Mary ",
        "AB12",
        "1 Ab St ",
        "1 rue ",
    ],
)
def test_pathological_text_takes_linear_time(piece):
    start_time = time.process_time()
    find_pii_mentions(piece * 100_000 + " :")
    assert time.process_time() - start_time < 10


def test_surrogates_preserve_pii_type_format_and_surrounding_text(spark):
    texts, surrogates = pseudonymize_texts(spark, [text for text, _, _ in SAMPLES])
    for (text, kind, original), new_text, [surrogate] in zip(
        SAMPLES, texts, surrogates
    ):
        assert surrogate != original and new_text == text.replace(original, surrogate)
        assert find_pii_mentions(new_text) == [(kind, surrogate)]
        assert kind == "ipv6" or re.sub(r"\w", "x", surrogate) == re.sub(
            r"\w", "x", original
        )
    assert (
        pseudonymize_texts(spark, [text for text, _, _ in SAMPLES], "another")[0][0]
        != texts[0]
    )


def test_check_digits_stay_valid_after_format_preserving_attempts_are_exhausted():
    assert (
        luhn_check_digit("411111111111111") == "1"
        and iban_check_digits("GB", "WEST12345698765432") == "82"
    )
    for attempt in (0, FORMAT_PRESERVING_ATTEMPTS):
        card = generate_surrogate(b"key", "card", "4111111111111111", attempt)
        assert card[0] == "4" and card[-1] == luhn_check_digit(card[:-1])
        assert len(card) == 16 + (attempt > 0)
        assert ipaddress.ip_address(
            generate_surrogate(b"key", "ipv4", "1.22.203.0", attempt)
        )


def test_given_name_surrogates_preserve_gender_and_script():
    for kind, names in GIVEN_NAMES.items():
        for name in names:
            listed_name, synthetic_name = (
                generate_surrogate(b"key", kind, name, attempt) for attempt in (0, 5)
            )
            assert listed_name in names
            assert {*map(script_of, listed_name + synthetic_name)} == {
                script_of(name[0])
            }
            assert (synthetic_name[-1] in "aeаяα") == (kind == "female_name")


def test_surrogates_are_consistent_within_and_across_documents(spark):
    texts, (story, notice, russian) = pseudonymize_texts(
        spark,
        [
            "Mary Quorvane (212-555-0142) met John Quorvane. Mary left, and QUORVANE stayed.",
            "Call Mrs. Quorvane on (212) 555 0142.",
            "Анна Заквилова и Иван Заквилов.",
        ],
    )
    mary, surname, phone, john, *repeat_mentions = story
    assert (
        repeat_mentions == [surname, mary, surname.upper()]
        and len({mary, john, surname}) == 3
    )
    assert notice == [surname, f"({phone[:3]}) {phone[4:7]} {phone[8:]}"]
    assert re.fullmatch(
        f"[А-Я][а-я]+ {russian[1]}ова и [А-Я][а-я]+ {russian[1]}ов.", texts[2]
    )
    assert not re.search(
        r"(?i)\b(mary|john|quorvane|анна|иван)\b|заквил", " ".join(texts)
    )


def test_entities_stay_distinct_when_surrogates_collide(spark):
    originals = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    first_attempts = {generate_surrogate(b"made up", "ipv4", ip, 0) for ip in originals}
    assert len(first_attempts) < len(originals) and first_attempts & set(originals)
    texts, _ = pseudonymize_texts(spark, originals)
    assert len(set(texts)) == len(originals) and not set(texts) & set(originals)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_prose("long", 200_000) + " 🙂 "
    email = "jo@example.org"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text + email),
        (4, "9" * 10**5),
        *[(None, email)] * 2,
    ]
    replaced_df = replace_personal_data(
        with_conflicting_columns(make_documents(spark, rows)), "made up"
    )
    actual = collect_sorted_rows(replaced_df, "doc_id", "text", "n_replaced")
    surrogate = actual[-1][1]
    assert surrogate != email and replaced_df.filter("edits = 'extra'").count() == 6
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, long_text + surrogate, 1),
        (4, "9" * 10**5, 0),
    ]
    assert actual == [*expected, (None, surrogate, 1), (None, surrogate, 1)]


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert replace_personal_data(make_documents(spark, []), "made up").collect() == []
    with pytest.raises(ValueError, match="secret"):
        replace_personal_data(make_documents(spark, []), "")
