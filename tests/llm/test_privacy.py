import re

import pyarrow.compute as pc
import pytest

from tallynet.llm.entities import (
    PERSON_PREFILTER_PATTERN,
    iban_remainder,
    identifiers,
    luhn_remainder,
    person_names,
)
from tallynet.llm.jobs import SURROGATE_KEY_SETTING, anonymized_texts
from tallynet.llm.names import FEMALE, MALE, NAMES
from tallynet.llm.privacy import assign_surrogates, replace_personal_data
from tallynet.llm.surrogates import generate_surrogate, match_mention_format
from tests.llm.samples import with_edge_cases, create_documents_df
from tests.support import assert_rows_equal, frame, settings

# All names, addresses, numbers and keys in this file are synthetic test data.
KEY = b"test key"
PLANTED_PII_PATTERN = (
    r"[\w.]+@\w+\.\w+\.\w+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
)


def shape(text):
    return "".join(
        "9" if char.isdecimal() else "aA"[char.isupper()] if char.isalpha() else char
        for char in text
    )


def pseudonymise_texts(spark, texts, key=KEY):
    result_df = replace_personal_data(
        create_documents_df(spark, list(enumerate(texts))), key
    )
    return [text for _, text in sorted(result_df.select("doc_id", "text").collect())]


def test_replaces_pii_and_preserves_other_text(spark, corpus_dir, corpus_texts):
    with settings(spark, {SURROGATE_KEY_SETTING: "test key"}):
        anonymized = dict(
            anonymized_texts(spark, corpus_dir).select("doc_id", "text").collect()
        )
    regular_docs = [(doc_id, text) for doc_id, text in corpus_texts if doc_id < 10**6]
    original_pii = {
        value
        for _, text in regular_docs
        for value in re.findall(PLANTED_PII_PATTERN, text)
    }
    assert len(original_pii) > 20
    for doc_id, text in regular_docs:
        assert re.sub(PLANTED_PII_PATTERN, "", anonymized[doc_id]) == re.sub(
            PLANTED_PII_PATTERN, "", text
        ) and shape(anonymized[doc_id]) == shape(text)
        assert not original_pii & set(
            re.findall(PLANTED_PII_PATTERN, anonymized[doc_id])
        )


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("email", "jo.doe+7@mail.example.org"),
        ("email", "Jo.Doe@Example.org"),
        ("email", "ИВАН@ПРИМЕР.РФ"),
        ("email", "用户@例子.中国"),
        ("phone", "+1 (202) 555-0143"),
        ("phone", "+44 20 7946 0958"),
        ("phone", "+4915112345678"),
        ("phone", "٢٠٢-٥٥٥-٠١٤٣"),
        ("phone", "06 12 34 56 78"),
        ("phone", "020 7946 0958"),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("ssn", "078-05-1120"),
        ("ipv4", "192.0.2.17"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"),
    ],
)
def test_surrogate_preserves_entity_kind_and_format(kind, text):
    (mention,) = identifiers(f"{text}.")
    surrogate = match_mention_format(
        generate_surrogate(KEY, kind, mention.value, 0),
        mention,
        text[mention.start : mention.end],
    )
    replaced_text = text[: mention.start] + surrogate
    (surrogate_mention,) = identifiers(replaced_text)
    assert (
        mention.kind == surrogate_mention.kind == kind
        and surrogate_mention.value != mention.value
    )
    assert (
        shape(replaced_text) == shape(text)
        and replaced_text.isascii() == text.isascii()
    )
    assert kind != "card" or luhn_remainder(surrogate_mention.value) == 0
    assert kind != "iban" or iban_remainder(surrogate_mention.value) == 1


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3.4.5",
        "2024-01-15 12:30:45",
        "0.1234567890123456",
        "999.1.1.1",
        "Apache License",
        "Anna Anna",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert not [*identifiers(text), *person_names(text)]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, russian, ipv6_text = pseudonymise_texts(
        spark,
        [
            "Then Mary Smith met Mr. Jones. Smith left, said Mary.",
            "Иван Сидоров и Анна Сидорова",
            "at 2001:db8::1 now",
        ],
    )
    given_name, family_name, other_family_name = re.fullmatch(
        r"Then (\w+) (\w+) met Mr\. (\w+)\. \2 left, said \1\.", english
    ).groups()
    assert (
        given_name in NAMES["LATIN"][FEMALE]
        and given_name != "Mary"
        and len({family_name, other_family_name, "Smith", "Jones"}) == 4
    )
    male_name, family_name, female_name = re.fullmatch(
        r"(\w+) (\w+) и (\w+) \2а", russian
    ).groups()
    assert (
        male_name in NAMES["CYRILLIC"][MALE]
        and female_name in NAMES["CYRILLIC"][FEMALE]
        and family_name != "Сидоров"
    )
    assert (
        re.fullmatch(r"at \w{4}:\w{3}::\w now", ipv6_text)
        and "2001:db8" not in ipv6_text
    )


@pytest.mark.parametrize(
    ("text", "roles"),
    [
        ("Then Mary Ann Smith left.", "Mary:female Ann:female Smith:family"),
        (
            "Kevin Nguyen met Priya Patel",
            "Kevin:male Nguyen:family Priya:female Patel:family",
        ),
        ("to JOHN SMITH", "JOHN:male SMITH:family"),
        ("WE ALL KNOW JOHN SMITH VERY WELL AND MARK THE DAY", "JOHN:male SMITH:family"),
        (
            "see Smith, John and others. However, Peter stayed.",
            "Smith:family John:male",
        ),
        ("Name: Quirk, Jane\n", "Quirk:family Jane:female"),
        ("ask Dr. van der Berg", "Berg:family"),
        ("John F. O'Neil-Quirk's book", "John:male O'Neil-Quirk:family"),
        ("Mr. James met James Brown.", "James:family James:male Brown:family"),
        (
            "Mr. Mark Black came. Black holes bore Black.",
            "Mark:male Black:family Black:family",
        ),
        (
            "My name is Xochi. Tamsin Quirk said no.",
            "Xochi:given Tamsin:given Quirk:family",
        ),
        ("Sra. Xochi García Quirk", "Xochi:female García:family Quirk:family"),
    ],
)
def test_detects_each_name_part_with_correct_role(text, roles):
    assert (
        " ".join(
            f"{text[mention.start : mention.end]}:{mention.kind.split('_')[0]}"
            for mention in person_names(text)
        )
        == roles
    )
    assert pc.match_substring_regex(text, PERSON_PREFILTER_PATTERN).as_py()


def test_surrogate_per_name_role_is_consistent_across_documents_and_casing(spark):
    family_only, both_roles, uppercase = pseudonymise_texts(
        spark, ["Mr. James", "Mr. James met James Brown", "JAMES BROWN"]
    )
    assert (
        both_roles.startswith(f"{family_only} met ")
        and both_roles.upper().endswith(uppercase)
        and len(set(both_roles.split())) == 5
    )
    assert not {"James", "Brown"} & set(both_roles.split())


def test_assignment_matches_sequential_reference_and_preserves_format_until_exhausted(
    spark,
):
    """The input uses 60 of the 100 two-digit values, so only 40 entities can get a two-digit surrogate."""
    values = [f"{number:02}" for number in range(60)]
    used = set(values)
    pending = dict.fromkeys(values, 0)
    expected = {}
    while pending:
        used_before_round = set(used)
        for value, first_attempt in list(pending.items()):
            attempts = range(first_attempt, max(2 * first_attempt, 1))
            attempt = next(
                (
                    i
                    for i in attempts
                    if generate_surrogate(KEY, "phone", value, i)
                    not in used_before_round
                ),
                attempts[-1],
            )
            pending[value] = attempt + 1
            if (
                surrogate := generate_surrogate(KEY, "phone", value, attempt)
            ) not in used:
                expected[value] = surrogate
                used.add(surrogate)
                del pending[value]
    assignments_df = assign_surrogates(
        frame(
            spark, [("phone", phone) for phone in values], "kind STRING, value STRING"
        ),
        KEY,
    )
    assert dict(assignments_df.select("value", "surrogate").collect()) == expected
    assert sorted(map(len, expected.values())) == [2] * 40 + [3] * 20


def test_overlapping_mentions_resolve_to_leftmost_longest(spark):
    (row,) = replace_personal_data(
        create_documents_df(spark, [(1, "202-555-0143@example.org")]), KEY
    ).collect()
    assert row.surrogates == [("email", 0, 24)]


def test_entity_has_one_surrogate_per_key(spark):
    texts = ["+1 (202) 555-0143", "202.555.0143"]
    first, second = (
        re.sub(r"\D", "", text)[-10:] for text in pseudonymise_texts(spark, texts)
    )
    assert (
        first
        == second
        == generate_surrogate(KEY, "phone", "2025550143", 0)
        != generate_surrogate(b"other", "phone", "2025550143", 0)
    )


def test_surrogates_do_not_collide_across_documents_in_small_value_space(
    spark, any_size
):
    texts = [".".join(f"{number:04}") for number in range(400)]
    surrogates = pseudonymise_texts(spark, texts * 2)
    assert (
        surrogates[:400] == surrogates[400:]
        and len(set(surrogates)) == 400
        and not set(surrogates) & set(texts)
    )


def test_surrogates_are_unique_when_name_list_is_exhausted(spark):
    entities = [
        ("family_name", f"name{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}")
        for i in range(100)
    ]
    assignments = assign_surrogates(
        frame(spark, entities, "kind STRING, value STRING"), KEY
    ).collect()
    assert len({row.surrogate for row in assignments}) == len(assignments) == 100


def test_edge_cases_without_pii_are_unchanged(spark):
    rows = with_edge_cases([(1, "write to jo@example.org")])
    result = replace_personal_data(create_documents_df(spark, rows), KEY).collect()
    assert_rows_equal(
        [row[:2] for row in result if not row.surrogates],
        [row for row in rows if row != rows[0]],
    )
    assert [row.surrogates for row in result if row.surrogates] == [
        [("email", 9, 23)]
    ] * 2
    assert (
        {row["with.dot"] for row in result} == {row.kind for row in result} == {"extra"}
    )


def test_empty_input_returns_no_rows(spark):
    assert not replace_personal_data(create_documents_df(spark, []), KEY).collect()
