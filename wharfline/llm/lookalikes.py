"""Generate format-preserving surrogate values from a secret key."""

import hmac
import re
import string
import unicodedata
from random import Random

from wharfline.llm.names import (
    FAMILY,
    FEMALE,
    GENDER_BY_NAME,
    GIVEN,
    MALE,
    SCRIPTS,
    NameScript,
)
from wharfline.llm.personal_data import iban_remainder, luhn_remainder

NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)

# A large corpus can exhaust the short values of a kind, so variable-length surrogates get longer
# after this many collisions.
ATTEMPTS_PER_LENGTH = 4


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate with the same kind, script, gender and format as `value`.

    Each `attempt` produces a new candidate. Without the key, the surrogate reveals nothing about
    the original beyond those properties.
    """
    rng = Random(hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256"))
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        script = SCRIPTS.get(_get_script_name(value[0]))
        if GENDER_BY_NAME.get(value) == kind and not attempt:
            return _permute_name(key, script.given_names[kind], value)
        if script:
            return _generate_name(rng, script, kind, len(value) + extra_length)
    if kind == "ipv4":
        return ".".join(
            _generate_octet(rng, len(octet), extra_length) for octet in value.split(".")
        )
    if kind == "ipv6":
        groups = (
            group and group.rjust(min(len(group) + extra_length, 4), "a")
            for group in value.split(":")
        )
        return _randomise_characters(rng, ":".join(groups), is_hexadecimal=True)
    if kind == "ssn":
        return _randomise_characters(rng, value)
    if kind == "card":
        body = value[0] + _randomise_characters(rng, value[1:-1])
        return f"{body}{-luhn_remainder(body + '0') % 10}"
    if kind == "iban":
        country = value[:2]
        account = _randomise_characters(rng, value[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    if kind == "email":
        local_part, domain, suffix = re.fullmatch(r"(.*)@(.*)(\..*)", value).groups()
        local_part = _randomise_characters(rng, local_part + "0" * extra_length)
        return f"{local_part}@{generate_surrogate(key, 'domain', domain)}{suffix}"
    is_hexadecimal = kind == "secret" and set(value) <= set(string.hexdigits + "-")
    return _randomise_characters(rng, value + value[-1] * extra_length, is_hexadecimal)


def _permute_name(key: bytes, names: list[str], name: str) -> str:
    """Apply a keyed cyclic permutation, so no two names collide and none maps to itself."""
    shuffled = sorted(
        names, key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
    )
    return shuffled[shuffled.index(name) - 1]


def _generate_name(rng: Random, script: NameScript, kind: str, length: int) -> str:
    num_syllables = max((length - 1) // 2, 2)
    pattern = [script.consonants, script.vowels] * num_syllables + [script.consonants]
    return "".join(map(rng.choice, pattern)) + script.endings.get(kind, "")


def _generate_octet(rng: Random, num_digits: int, length_tolerance: int) -> str:
    min_digits = max(num_digits - length_tolerance, 1)
    max_digits = num_digits + length_tolerance
    return str(rng.randrange(10 ** (min_digits - 1), min(10**max_digits, 255)))


def _randomise_characters(rng: Random, value: str, is_hexadecimal: bool = False) -> str:
    def randomise_char(char: str) -> str:
        if char.isdigit():
            return rng.choice(string.digits)
        if not char.isalpha():
            return char
        letter = rng.choice(
            "abcdef" if is_hexadecimal else _get_same_script_letters(char.lower()[0])
        )
        return letter.upper() if char.isupper() else letter

    return "".join(map(randomise_char, value))


def _get_same_script_letters(letter: str) -> str:
    script_name = _get_script_name(letter)
    if script := SCRIPTS.get(script_name):
        is_vowel = unicodedata.normalize("NFD", letter)[0] in script.vowels
        return script.vowels if is_vowel else script.consonants
    nearby_letters = filter(
        str.isalpha, map(chr, range(ord(letter) - 32, ord(letter) + 32))
    )
    return "".join(
        char.lower()[0]
        for char in nearby_letters
        if _get_script_name(char) == script_name
    )


def _get_script_name(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
