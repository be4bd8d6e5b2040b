"""Detect personal data (PII) and secrets in text using patterns, checksums and context."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from wharfline.functions import ColumnOrName
from wharfline.llm.batches import map_texts
from wharfline.llm.names import (
    FAMILY,
    SURNAME_SUFFIXES,
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    GIVEN,
    INTRODUCTION_PHRASES,
)

# Kinds whose separators are stripped, because character grouping does not change the entity.
GROUPED_KINDS = ("card", "iban", "phone", "ssn")


class Mention(NamedTuple):
    """A character span to replace, with the entity's normalised `value`."""

    start: int
    end: int
    kind: str
    value: str


_MENTIONS_SCHEMA = "array<struct<start:int,end:int,kind:string,value:string>>"
_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )
)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _is_identifying_ip(text: str) -> bool:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return False
    return not (address.is_loopback or address.is_unspecified)


class _Detector(NamedTuple):
    kind: str
    pattern: str
    confirms: Callable[[str], object] = bool


_LATIN_WORD = "[A-ZÀ-ÖØ-Ý][a-zß-öø-ÿ]++"
_STREET_NAME = (
    rf"(?:de l(?:as? |os |')|de[ls]? |du )?({_LATIN_WORD}(?:[ -]{_LATIN_WORD})?)"
)

# Capture group 1 is the span to replace. Earlier detectors take precedence when matches overlap.
_DETECTORS = (
    _Detector(
        "secret", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w+/=\s]++)-----END"
    ),
    _Detector("secret", r"(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)"),
    _Detector("email", r"(?<![\w.%+-])[.%+-]*+([\w.%+-]++@[\w-]++(?:\.[\w-]++)+)"),
    _Detector("secret", r"\b(?:AKIA|ASIA)([0-9A-Z]{16})\b"),
    _Detector(
        "secret",
        r"\b(?:AIza|gh[opsru]_|github_pat_|glpat-|hf_|npm_|sk-|sk_live_|xox[abps]-)"
        r"((?=[\w-]{0,40}\d)[\w-]{20,}+)",
    ),
    _Detector("secret", r"\bBearer ((?=[\w+/-]{0,40}\d)[\w+/-]{16,}+(?:\.[\w+/-]++)*)"),
    _Detector(
        "secret",
        r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_ -]?key)["']?"""
        r"""\s{0,3}[:=]\s{0,3}(?:["']|(?=[\w+/-]{0,40}\d))([\w+/-]{8,}+(?:\.[\w+/-]++)*)""",
    ),
    _Detector("secret", r"""["']([0-9a-fA-F]{32,}+)["']"""),
    _Detector(
        "iban",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{0,2}\d)?)\b",
        lambda account: iban_remainder(account) == 1,
    ),
    _Detector(
        "card",
        r"(?a)(?<![\w+])(?<!\d\.)(?=[3-6]|2[2-7])"
        r"(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        lambda digits: not luhn_remainder(digits),
    ),
    _Detector(
        "ipv4",
        r"(?a)(?<!\w)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
        _is_identifying_ip,
    ),
    _Detector(
        "ipv6",
        r"(?ai)(?<![\w:])([\da-f]{4}(?:::?[\da-f]{1,4}){2,7})(?!:?\w)",
        _is_identifying_ip,
    ),
    _Detector("ssn", r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?![\d-])"),
    _Detector(
        "phone",
        r"(?a)(?<![\w+])(?:\+?1[\s.-]?)?((?:\(\d{3}\)\s?|\d{3}[.-])\d{3}[\s.-]\d{4})(?!\d)",
    ),
    _Detector(
        "phone",
        r"(?a)(?<![\w+])\+(?:[17]|[2-9]\d\d(?=\D)|[2-9]\d)[ .-]?(\(?\d(?:\)?[ .-]?\d){6,11})\b",
    ),
    _Detector(
        "phone",
        r"(?a)(?<![\w.,-])0([1-9](?:[ .]\d\d){4}|[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4})\b",
    ),
    _Detector(
        "street",
        r"\b(\d{1,5}(?: [A-Z][a-z]++){1,3}) (?:Street|Road|Avenue|Lane|Drive|Boulevard)\b",
    ),
    _Detector(
        "street", r"\b([A-ZÄÖÜ][a-zäöüß]{2,30})(?:stra(?:ß|ss)e|str\.|gasse|allee) \d"
    ),
    _Detector(
        "street", rf"\b\d{{1,4}},? (?:rue|avenue|boulevard|impasse) {_STREET_NAME}"
    ),
    _Detector("street", rf"\b(?:[Cc]alle|[Aa]venida|[Pp]aseo) {_STREET_NAME},? \d"),
)

_CAPITALISED_WORD = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_TITLES = "|".join(GENDER_BY_TITLE)
_GIVEN_NAMES = "|".join(map(str.capitalize, GENDER_BY_NAME))
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTION_PHRASES)})"
_PERSON = (
    rf"\b(?:(?:(?P<title>{_TITLES})\.? ){{1,3}}+"
    rf"(?P<part>{_CAPITALISED_WORD})(?: (?P<part>{_CAPITALISED_WORD}))?"
    rf"|(?:(?P<part>{_GIVEN_NAMES}) ){{1,3}}(?:\p{{Lu}}\. )?(?P<part>{_CAPITALISED_WORD})"
    rf"|(?<=\b{_INTRODUCTION} )(?P<part>{_CAPITALISED_WORD})(?: (?P<part>{_CAPITALISED_WORD})){{0,2}})\b"
)

# Any text with a detector or person match also matches one of these prefilters. They run in linear
# time and let most texts skip the full patterns.
_DETECTOR_PREFILTER = r"""\d|@|[:=]\s*["']|A[KS]IA|PRIVATE KEY|eyJ|[a-fA-F]{32}"""
_PERSON_PREFILTER = rf"(?:{_TITLES}|{_GIVEN_NAMES}|{_INTRODUCTION})\.? \p{{Lu}}"


def find_mentions(text: ColumnOrName) -> Column:
    """Return every `Mention` in a text, ordered by position. A null or empty text has none.

    Detects email addresses, phone numbers, street addresses (English, French, German and Spanish),
    IP addresses, US social security numbers, payment cards and IBANs with valid checksums, keys,
    tokens, passwords and person names. A name is detected by a title, a known given name or one of
    the `INTRODUCTION_PHRASES`. Each part of a detected name is then also matched on its own
    throughout the same text.
    """
    return map_texts(_find_mentions_batch, _MENTIONS_SCHEMA, text)


def _find_mentions_batch(texts: pa.Array) -> pa.Array:
    mentions = [[] for _ in range(len(texts))]
    detector_mask = pc.match_substring_regex(texts, _DETECTOR_PREFILTER)
    person_mask = pc.match_substring_regex(texts, _PERSON_PREFILTER)
    for row in pc.indices_nonzero(pc.or_(detector_mask, person_mask)).to_pylist():
        mentions[row], redacted_text = _apply_detectors(texts[row].as_py())
        if person_mask[row].as_py():
            mentions[row].extend(_find_person_names(redacted_text))
    return pa.array(map(sorted, mentions), _MENTIONS_ARROW_TYPE)


def _apply_detectors(text: str) -> tuple[list[Mention], str]:
    """Run all detectors and return their mentions and the text with those matches redacted."""
    mentions = []

    def record_and_redact(detector: _Detector, match: re.Match) -> str:
        value = match[1] if detector.kind == "secret" else match[1].lower()
        if detector.kind in GROUPED_KINDS:
            value = "".join(filter(str.isalnum, value))
        if not (any(map(str.isalnum, value)) and detector.confirms(value)):
            return match[0]
        mentions.append(Mention(*match.span(1), detector.kind, value))
        return "\0" * len(match[0])

    for detector in _DETECTORS:
        text = re.sub(
            detector.pattern,
            lambda match, det=detector: record_and_redact(det, match),
            text,
        )
    return mentions, text


def _find_person_names(text: str) -> Iterator[Mention]:
    kind_by_name: dict[str, str] = {}
    for person in regex.finditer(_PERSON, text):
        parts = person.captures("part")
        titles = person.captures("title")
        default_kind = GENDER_BY_TITLE[titles[0]] if titles else GIVEN
        # A single name is a family name after a title, and a given name after an introduction.
        given_names = parts[:-1] if titles or len(parts) > 1 else parts
        for name in given_names:
            kind_by_name.setdefault(
                name, GENDER_BY_NAME.get(name.lower(), default_kind)
            )
        kind_by_name.setdefault(parts[-1], FAMILY)
    for word in regex.finditer(rf"\b{_CAPITALISED_WORD}\b", text):
        name, kind = word[0], kind_by_name.get(word[0])
        if kind == FAMILY:
            surname_suffix = next(
                (suffix for suffix in SURNAME_SUFFIXES if name[2:].endswith(suffix)), ""
            )
            name = name.removesuffix(surname_suffix)
        if kind:
            yield Mention(word.start(), word.start() + len(name), kind, name.lower())
