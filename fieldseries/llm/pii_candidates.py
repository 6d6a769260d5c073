"""Regex-based detection of candidate PII spans. All patterns run in time linear in the text length."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from ipaddress import AddressValueError, IPv6Address
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CANDIDATES_TYPE = "array<struct<kind: string, start: int, end: int, checked: boolean, text: string, before: string, after: string>>"

# Number of context characters on each side of a span that are available to the labelers.
CONTEXT_CHARS = 48

_SPAN_FIELDS = {"kind": "string", "start": "int32", "end": "int32", "checked": "bool"}
_ARROW_CANDIDATE_TYPE = pa.struct(
    pa.schema(_SPAN_FIELDS | dict.fromkeys(("text", "before", "after"), "string"))
)


class PiiPattern(NamedTuple):
    """A PII regex with a ``hint`` regex to prefilter texts. The span is ``pattern``'s capture group if it has one."""

    hint: str
    pattern: str
    check: Callable[[str], bool] = lambda text: False


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn checksum."""
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_ipv6(text: str) -> bool:
    try:
        return IPv6Address(text).is_global
    except AddressValueError:
        return False


def _letter_class(case_predicate: Callable[[str], bool]) -> str:
    """Build a regex character class of the Latin, Greek, Cyrillic and Armenian letters in the given case."""
    return f"[{''.join(filter(case_predicate, map(chr, [*range(0x590), *range(0x1E00, 0x2000)])))}]"


_LOCAL = "A-Za-z0-9._%+-"
_DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CAPITAL = _letter_class(str.isupper)
_CAPITALISED = f"{_CAPITAL}{_letter_class(str.islower)}{{1,30}}"
_NAME = f"(?:Ma?c|[OD]['’])?{_CAPITALISED}(?:-{_CAPITALISED})?"
# Name particles that can precede a surname.
_PARTICLES = "(?:(?:bin|da|de|del|den|der|di|dos|du|ibn|la|le|van|von) ){0,2}"
_STREET_SUFFIXES = (
    "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Way|Court|Square"
)
_YEAR = "(?:19|20)[0-9]{2}"
_NATIONAL_ID = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
_APART = r"(?<![\w.+-])"
_ENDED = r"(?![\w-]|\.[0-9])"

# Matches are treated as PII if they pass validation, and dropped otherwise.
HIGH_CONFIDENCE_PATTERNS = {
    # Skip whole character runs that are not followed by a domain, to avoid rescanning a long run from every position.
    "email": PiiPattern(
        "@",
        rf"(?:[^{_LOCAL}]++|[{_LOCAL}]++(?!{_DOMAIN}))*+([{_LOCAL}]++{_DOMAIN}|\Z)",
        bool,
    ),
    "ip": PiiPattern(
        r"\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip
    ),
    "card": PiiPattern("[0-9]([ -]?[0-9]){11}", "[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": PiiPattern(r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
# A fitted model decides whether these matches are PII.
AMBIGUOUS_PATTERNS = {
    "masked_email": PiiPattern(
        _AT, rf"{_APART}[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}"
    ),
    "ipv6": PiiPattern(
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    "account": PiiPattern(
        "[0-9]{4}[ -]?[0-9]{4}",
        rf"{_APART}(?:[0-9]{{8,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}){_ENDED}",
        _is_card,
    ),
    "local_phone": PiiPattern(
        "[0-9]{2}[ ./-][0-9]{2}",
        rf"{_APART}(?:\+[0-9]{{1,3}} )?(?:(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])?[0-9]{{3}}[ .-][0-9]{{4}}"
        rf"|(?!{_NATIONAL_ID})0[0-9]{{1,4}}(?:[ ./-][0-9]{{2,8}}){{1,4}}){_ENDED}",
        _is_phone,
    ),
    "national_id": PiiPattern("-[0-9]{2}-[0-9]{4}", f"{_APART}{_NATIONAL_ID}{_ENDED}"),
    "iban": PiiPattern(
        "[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
    ),
    "birth_date": PiiPattern(
        "[./-][0-9]{1,2}[./-][0-9]{2}",
        rf"{_APART}(?:[0-3]?[0-9][./][0-3]?[0-9][./]{_YEAR}|{_YEAR}-[01][0-9]-[0-3][0-9]){_ENDED}",
    ),
    "address": PiiPattern(
        r"[0-9],? [\p{Lu}ra]|[eg] [0-9]",
        rf"\b(?:[0-9]{{1,5}}(?: {_NAME}){{1,3}} (?:{_STREET_SUFFIXES})|{_NAME}(?:straße|strasse|weg|gasse|allee) [0-9]{{1,4}}"
        rf"|[0-9]{{1,4}},? (?:rue|avenue)(?: de la| de| du| des)? {_NAME})\b",
    ),
    # Match name pairs separated only by optional initials and particles (overlaps included), or one name after a title.
    "name": PiiPattern(
        rf"\p{{Lu}}\p{{Ll}}+ {_PARTICLES}\p{{Lu}}|(Mr|Mrs|Ms|Dr)\. ",
        rf"\b(?={_CAPITAL})(?=({_NAME} (?:{_CAPITAL}\. ){{0,2}}{_PARTICLES}{_NAME}\b"
        rf"|(?:(?<=\b[MD]r\. )|(?<=\bMs\. )|(?<=\bMrs\. )){_PARTICLES}{_NAME}\b))",
    ),
}
_PATTERNS = HIGH_CONFIDENCE_PATTERNS | AMBIGUOUS_PATTERNS
KINDS = tuple(_PATTERNS)


def find_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's spans as ``CANDIDATES_TYPE``, sorted by start, then ``KINDS``. Offsets are in code points."""
    kinds_by_row = defaultdict(list)
    for kind, pii_pattern in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pii_pattern.hint)
        ).to_pylist():
            kinds_by_row[row].append(kind)
    candidates = [
        (
            list(_iter_candidates(texts[row].as_py(), kinds_by_row[row]))
            if row in kinds_by_row
            else []
        )
        for row in range(len(texts))
    ]
    return pa.array(candidates, pa.list_(_ARROW_CANDIDATE_TYPE))


def _iter_candidates(text: str, kinds: list[str]) -> Iterator[tuple]:
    spans = []
    for kind in kinds:
        pii_pattern = _PATTERNS[kind]
        for match in re.finditer(pii_pattern.pattern, text):
            start, end = match.span(match.re.groups)
            if (
                is_valid := pii_pattern.check(text[start:end])
            ) or kind in AMBIGUOUS_PATTERNS:
                spans.append((kind, start, end, is_valid))
    spans.sort(key=lambda span: span[1])

    confident_spans = [
        (start, end)
        for kind, start, end, _ in spans
        if kind in HIGH_CONFIDENCE_PATTERNS
    ]
    running_max_end = list(
        accumulate((end for _, end in confident_spans), max, initial=0)
    )
    for kind, start, end, is_valid in spans:
        # An ambiguous span contained in a high-confidence span is redundant, so skip it.
        if (
            kind in HIGH_CONFIDENCE_PATTERNS
            or end
            > running_max_end[
                bisect_right(confident_spans, start, key=lambda span: span[0])
            ]
        ):
            context = (
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[end : end + CONTEXT_CHARS],
            )
            yield kind, start, end, is_valid, text[start:end], *context
