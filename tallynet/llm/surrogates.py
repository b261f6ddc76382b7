"""Generate keyed surrogates that preserve the type, script, gender and format of the entity they replace."""

import hmac
import ipaddress
import itertools
import math
import string
import unicodedata
from collections.abc import Sequence

from tallynet.llm.entities import Mention, feminine_form, iban_remainder, luhn_remainder
from tallynet.llm.names import FAMILY, FEMALE, MALE, NAMES, SYLLABLE_LETTERS, UNKNOWN

_NAME_KINDS = (FEMALE, MALE, FAMILY, UNKNOWN)


class _KeyedRandom:
    """HMAC-based random generator that is deterministic for a given key and seed, and unpredictable without the key."""

    def __init__(self, key: bytes, seed: str):
        self._numbers = (
            hmac.digest(key, f"{counter}:{seed}".encode(), "sha256")
            for counter in itertools.count()
        )

    def choice(self, options: Sequence):
        return options[self.below(len(options))]

    def below(self, limit: int) -> int:
        return (
            int.from_bytes(
                b"".join(itertools.islice(self._numbers, 1 + limit.bit_length() // 192))
            )
            % limit
        )

    def walk(self, alphabets: Sequence[Sequence], steps: int) -> list:
        """Return one symbol per alphabet. Incrementing ``steps`` visits every combination before repeating any."""
        size = math.prod(map(len, alphabets))
        start = self.below(size)
        stride = next(
            candidate
            for candidate in itertools.count(self.below(size))
            if math.gcd(candidate, size) == 1
        )
        combination_idx = start + steps * stride
        symbols = []
        for alphabet in alphabets:
            combination_idx, symbol_idx = divmod(combination_idx, len(alphabet))
            symbols.append(alphabet[symbol_idx])
        return symbols

    def like(self, text: str) -> str:
        """Replace digits and letters with random ones from the same script, leaving other characters unchanged."""
        return "".join(self.choice(_get_replacement_chars(char)) for char in text)


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _get_replacement_chars(char: str) -> Sequence[str]:
    if char.isdecimal():
        return [chr(ord(char) - int(char) + digit) for digit in range(10)]
    if not char.isalpha():
        return char
    if _get_script(char) in SYLLABLE_LETTERS:
        letters = "".join(SYLLABLE_LETTERS[_get_script(char)])
        return letters.upper() if char.isupper() else letters
    candidates = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return [
        x
        for x in candidates
        if _get_script(x) == _get_script(char)
        and unicodedata.category(x) == unicodedata.category(char)
    ]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return the entity's surrogate for the given attempt, in the canonical form for its kind.

    For identifiers, successive attempts follow a keyed permutation of all values in the same format. The format is
    widened only once those values are exhausted.
    """
    if kind in _NAME_KINDS:
        return _generate_name(
            _KeyedRandom(key, f"{attempt}:{kind}:{value}"), kind, value, attempt
        )
    for widen_level in itertools.count():
        alphabets = _get_format_alphabets(kind, value, widen_level)
        if attempt < (size := math.prod(map(len, alphabets))):
            break
        attempt -= size
    symbols = _KeyedRandom(key, f"{widen_level}:{kind}:{value}").walk(
        alphabets, attempt
    )
    if kind in ("ipv4", "ipv6"):
        return (
            ".".join(map(str, symbols))
            if kind == "ipv4"
            else ":".join(f"{group:04x}" for group in symbols)
        )
    generated = "".join(symbols)
    if kind == "email":
        # Seed on the domain alone so that addresses sharing a domain also share a surrogate domain.
        domain = value.partition("@")[2]
        name, _, tld = domain.rpartition(".")
        return f"{generated}@{_KeyedRandom(key, domain).like(name)}.{tld}"
    if kind == "card":
        candidates = (
            value[0] + generated + check_digit for check_digit in string.digits
        )
        return next(
            number
            for number in candidates
            if luhn_remainder(number) == luhn_remainder(value)
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + generated):02}{generated}"
        if kind == "iban"
        else generated
    )


def _get_format_alphabets(kind: str, value: str, widen_level: int) -> list[Sequence]:
    """Return the allowed symbols for each replaceable position in an identifier."""
    if kind == "ipv4":
        octet_ranges = [range(10), range(10, 100), range(100, 256)]
        return [
            range(256 * widen_level) if widen_level else octet_ranges[len(octet) - 1]
            for octet in value.split(".")
        ]
    if kind == "ipv6":
        limits = [16 ** len(group.lstrip("0")) for group in value.split(":")]
        return [
            range(16**4) if widen_level else range(limit // 16, limit)
            for limit in limits
        ]
    replaceable = {
        "email": value.partition("@")[0],
        "card": value[1:-1],
        "iban": value[4:],
    }.get(kind, value)
    return [_get_replacement_chars(char) for char in replaceable + "0" * widen_level]


def _generate_name(rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    """Pick a name from ``NAMES``. Later attempts prepend more syllables, which preserves the gendered suffix."""
    script = _get_script(value[0])
    num_syllables = (attempt // 2).bit_length()
    if script not in NAMES:
        return rng.like(value[0] * num_syllables + value)
    consonants, vowels = SYLLABLE_LETTERS[script]
    name = rng.choice(
        NAMES[script][rng.choice((FEMALE, MALE)) if kind == UNKNOWN else kind]
    ).lower()
    syllable_pattern = (
        (vowels, consonants) if name[0] in vowels else (consonants, vowels)
    )
    return (
        "".join(rng.choice(letters) for letters in syllable_pattern * num_syllables)
        + name
    )


def match_mention_format(surrogate: str, mention: Mention, original: str) -> str:
    """Format the surrogate to match the mention's case, separators, digit script and grammatical gender."""
    if mention.kind in _NAME_KINDS:
        name = (
            surrogate if original.lower() == mention.value else feminine_form(surrogate)
        )
        return name.upper() if original.isupper() else name.title()
    if mention.kind == "ipv6" and original.lower() != mention.value:
        surrogate = ipaddress.IPv6Address(surrogate).compressed
    if mention.kind in ("email", "ipv4", "ipv6"):
        case_template = original.ljust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, case_template)
        )
    chars = iter(surrogate)
    formatted = [
        _match_digit_script(old, next(chars)) if old.isalnum() else old
        for old in original
    ]
    return "".join([*formatted, *chars])


def _match_digit_script(old: str, new: str) -> str:
    return _get_replacement_chars(old)[int(new)] if old.isdecimal() else new
