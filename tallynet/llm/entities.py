"""Detect personally identifiable information (PII) in text and normalize each mention to a canonical entity."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import regex

from tallynet.llm.names import (
    AMBIGUOUS_NAMES,
    FAMILY,
    FAMILY_ENDINGS,
    FEMALE,
    INTRODUCTIONS,
    MALE,
    NAMES,
    NAME_STOPWORDS,
    PARTICLES,
    SPEECH_VERBS,
    TITLES,
    UNKNOWN,
)

_GENDER_BY_NAME = {
    name.lower(): kind
    for names_by_kind in NAMES.values()
    for kind in (FEMALE, MALE)
    for name in names_by_kind[kind]
}
_FAMILY_NAMES = {
    name.lower() for names_by_kind in NAMES.values() for name in names_by_kind[FAMILY]
}
_KIND_BY_TITLE = {title.lower(): kind for title, kind in TITLES.items()}
_TITLE_PATTERN = "|".join(form for title in TITLES for form in (title, title.upper()))
_PARTICLES_PATTERN = f"(?:(?:{'|'.join(PARTICLES)}) )*"
_MAX_NAME_WORDS = 4

_CAPITALISED_WORD_RE = regex.compile(
    r"(?<![\w@-])\p{Lu}(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)*+(?![\w@])"
)
_NAME_SEPARATOR_RE = regex.compile(rf" (?:\p{{Lu}}\. ?)*{_PARTICLES_PATTERN}")
_INTRODUCTION_RE = regex.compile(rf"(?i)(?<=\b(?:{'|'.join(INTRODUCTIONS)}) )")
_SPEECH_VERB_RE = regex.compile(rf" (?:{'|'.join(SPEECH_VERBS)})\b")
_MID_SENTENCE_RE = regex.compile(r"(?<=[\w,;] )")
_OPENS_FIELD = regex.compile(r"(?m)(?<=^|[:;] )")
_CLOSES_FIELD = regex.compile(r"(?m)\r?$|;| \(| \p{Lu}\.")
_IDENTIFIER_RE = regex.compile(
    r"""
    (?<![\w.+-])[.+-]*+(?P<email>\w[\w.+-]*+@(?:[\w-]++\.)+\p{L}{2,}+)
    | (?<!\w)(?:
        (?P<iban>[A-Z]{2}\d{2}(?:\ ?[A-Z\d]{4}){3,7}(?:\ ?\d{1,3})?)
        | (?<!:)(?P<ipv6>(?:[\da-fA-F]{1,4}::?){2,7}[\da-fA-F]{1,4})
        | (?<!\d\.)(?:
            (?P<ipv4>(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9]))
            | (?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})
            | (?P<ssn>\d{3}-\d{2}-\d{4})
            | (?:\+\d{1,3}[ .-]?)?(?P<phone>(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4})
            | \+\d{1,3}[ .-](?P<phone>\(?\d(?:\)?[ .-]?\d){6,11})
            | \+(?:[17]|\d\d)(?P<phone>\d{7,12})
            | (?<!\d[ -])0(?P<phone>[1-9](?:[ .-]\d\d){4}|[1-9]\d{1,3}[ /-]\d{3,4}\ ?\d{3,4})(?![ -]\d)
        )(?!\.\d)
    )(?!\w)
    """,
    regex.VERBOSE,
)

# RE2 prefilters that match a superset of the texts matched by the patterns above.
IDENTIFIER_PREFILTER_PATTERN = r"@|\p{Nd}{3}|\p{Nd}[ .:-]\p{Nd}|[\da-fA-F]::?[\da-fA-F]"
PERSON_PREFILTER_PATTERN = rf"(?:(?:{_TITLE_PATTERN})\.|\p{{Lu}}\pL+,?|(?i:{'|'.join(INTRODUCTIONS)})) {_PARTICLES_PATTERN}\p{{Lu}}"


class Mention(NamedTuple):
    """A text span that refers to an entity. Mentions of one entity share a kind and value regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def identifiers(text: str) -> Iterator[Mention]:
    """Yield mentions of email and IP addresses, and of phone, card, bank account and social security numbers."""
    for match in _IDENTIFIER_RE.finditer(text):
        kind = match.lastgroup
        if value := _normalize_identifier(kind, match[kind]):
            yield Mention(*match.span(kind), kind, value)


def _normalize_identifier(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an identifier, or ``None`` if it fails validation."""
    if kind == "email":
        return raw_value.lower()
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).exploded
        except ValueError:
            return None
    value = "".join(
        str(int(char)) if char.isdecimal() else char
        for char in raw_value
        if char.isalnum()
    )
    # Accept 16-digit numbers even if the Luhn check fails, so that mistyped card numbers are still detected.
    if kind == "card" and len(value) != 16 and luhn_remainder(value):
        return None
    return None if kind == "iban" and iban_remainder(value) != 1 else value


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def person_names(text: str) -> Iterator[Mention]:
    """Yield a mention, labelled by kind, for each word of every full name and for other occurrences of those words.

    A standalone word inherits its kind from the full name, preferring family name if it was used as both given and
    family name. Names that are also common words are skipped at the start of a sentence unless a speech verb follows.
    """
    words = list(_CAPITALISED_WORD_RE.finditer(text))
    candidates = list(_find_name_candidates(text, words))
    kind_by_offset = {
        word.start(): kind
        for candidate in candidates
        for word, kind in _match_full_name(text, candidate)
    }
    for (*_, family), (given, *rest) in pairwise(candidates):
        if (
            not rest
            and family.start() not in kind_by_offset
            and _is_inverted_name(text, family, given)
        ):
            kind_by_offset |= {
                family.start(): FAMILY,
                given.start(): _GENDER_BY_NAME[given[0].lower()],
            }
    name_parts = sorted(
        (
            (kind_by_offset[x.start()], x[0])
            for x in words
            if x.start() in kind_by_offset
        ),
        key=lambda part: part[0] == FAMILY,
    )
    kind_by_name = {_normalize_name(kind, word): kind for kind, word in name_parts}
    for word in words if kind_by_name else ():
        kind, lowercased = kind_by_offset.get(word.start()), word[0].lower()
        if (
            lowercased not in AMBIGUOUS_NAMES
            or _MID_SENTENCE_RE.match(text, word.start())
            or _SPEECH_VERB_RE.match(text, word.end())
        ):
            kind = (
                kind
                or kind_by_name.get(lowercased)
                or kind_by_name.get(masculine_form(lowercased))
            )
        if kind:
            yield Mention(*word.span(), kind, _normalize_name(kind, word[0]))


def _normalize_name(kind: str, word: str) -> str:
    return masculine_form(word.lower()) if kind == FAMILY else word.lower()


def _find_name_candidates(
    text: str, words: list[regex.Match]
) -> Iterator[list[regex.Match]]:
    """Group capitalised words into candidate names with their titles, allowing initials and particles in between."""
    candidate = []
    for word in (match for match in words if match[0].lower() not in NAME_STOPWORDS):
        if candidate:
            previous = candidate[-1]
            after_title = candidate[-1][0].lower() in _KIND_BY_TITLE
            separator = text[previous.end() : word.start()]
            is_continuation = _NAME_SEPARATOR_RE.fullmatch(
                separator.removeprefix(".") if after_title else separator
            )
            if (
                not is_continuation
                or word[0] == previous[0]
                or (word[0].lower() in _KIND_BY_TITLE and not after_title)
            ):
                yield candidate
                candidate = []
        candidate.append(word)
    if candidate:
        yield candidate


def _match_full_name(
    text: str, candidate: list[regex.Match]
) -> Iterator[tuple[regex.Match, str]]:
    """Yield ``(word, kind)`` for the words identified as a name by a title, introduction, speech verb or known name."""
    title_kinds = [
        _KIND_BY_TITLE[word[0].lower()]
        for word in candidate
        if word[0].lower() in _KIND_BY_TITLE
    ]
    words = candidate[len(title_kinds) :]
    values = [word[0].lower() for word in words]
    given_index = next(
        (i for i, value in enumerate(values[:-1]) if value in _GENDER_BY_NAME), None
    )
    family_indices = [
        i
        for i, value in enumerate(values)
        if i and masculine_form(value) in _FAMILY_NAMES
    ]
    if len(words) > _MAX_NAME_WORDS:
        # In headings and all-caps text, capitalisation does not indicate where a name ends.
        spans = [
            (i - 1, i + 1) for i in family_indices if values[i - 1] in _GENDER_BY_NAME
        ]
        if not words[-1][0].isupper():
            spans += [
                (i, i + 2)
                for i, value in enumerate(values[:-1])
                if value in _GENDER_BY_NAME or (title_kinds and not i)
            ]
    elif title_kinds or _INTRODUCTION_RE.match(text, candidate[0].start()):
        spans = [(0, len(words))]
    elif given_index is not None:
        spans = [(given_index, len(words))]
    elif family_indices:
        spans = [(family_indices[0] - 1, family_indices[-1] + 1)]
    else:
        spans = (
            [(0, len(words))]
            if len(words) > 1 and _SPEECH_VERB_RE.match(text, words[-1].end())
            else []
        )
    gender = next((kind for kind in title_kinds if kind != UNKNOWN), UNKNOWN)
    for start, end in spans:
        for i in range(start, end):
            is_last = i == end - 1 and (i > start or bool(title_kinds))
            yield words[i], (
                FAMILY
                if is_last or (i > start and i in family_indices)
                else _GENDER_BY_NAME.get(values[i], gender)
            )


def _is_inverted_name(text: str, family: regex.Match, given: regex.Match) -> bool:
    """Check whether two words form ``Family, Given`` and either use a known family name or fill a line or field."""
    if (
        text[family.end() : given.start()] != ", "
        or given[0].lower() not in _GENDER_BY_NAME
    ):
        return False
    fills_field = _OPENS_FIELD.match(text, family.start()) and _CLOSES_FIELD.match(
        text, given.end()
    )
    return bool(fills_field) or masculine_form(family[0].lower()) in _FAMILY_NAMES


def masculine_form(family: str) -> str:
    return next(
        (
            family.removesuffix(feminine) + masculine
            for masculine, feminine in FAMILY_ENDINGS
            if family.endswith(feminine)
        ),
        family,
    )


def feminine_form(family: str) -> str:
    return next(
        (
            family.removesuffix(masculine) + feminine
            for masculine, feminine in FAMILY_ENDINGS
            if family.endswith(masculine)
        ),
        family,
    )
