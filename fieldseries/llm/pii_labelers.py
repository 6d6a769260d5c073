"""Weak-supervision labelers: heuristics that each vote on some candidate PII spans and abstain on the rest.

A rule is a SQL predicate on the candidate struct ``span``. Rules may be noisy or incomplete, because each labeler's
reliability is estimated from the corpus.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Labeler(NamedTuple):
    """A labeling function that votes PII or non-PII, per ``personal``, when the rule for a span's kind matches."""

    name: str
    personal: bool
    rules: Mapping[str, str]


def _listed(words: str) -> tuple[str, ...]:
    return tuple(word.replace("_", " ") for word in words.split())


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase lookup lists. The defaults are the most common names in English, German, French and Spanish."""

    given_names: Sequence[str] = _listed(
        """alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david elena elizabeth emily
        emma francisco françois hans isabel jacques james jane javier jean jennifer jessica john jorge josé joseph juan
        julia jürgen karen klaus laura linda lisa louis lucía luis manuel maria maría marie mary matthew michael michel
        miguel monika nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard robert
        sabine sarah sophie stefan susan thomas ursula william wolfgang"""
    )
    surnames: Sequence[str] = _listed(
        """anderson bauer becker bernard brown clark davis díaz dubois dupont durand evans fernández fischer garcia
        garcía gómez gonzález harris hernández hoffmann jackson johnson jones koch laurent lefebvre leroy lewis lópez
        martin martínez meyer miller moore moreau moreno müller pérez richter roberts robinson rodríguez ruiz sánchez
        schmidt schneider schulz smith taylor thompson wagner walker weber williams wilson wright"""
    )
    # Words indicating that a name refers to a place or an organization.
    public_names: Sequence[str] = _listed(
        """airport bank bay city college company corporation council county east foundation group hospital hotel inc
        institute island kingdom lake license los ltd mount museum national new north park press republic river saint
        san santa school south states station street united university valley west"""
    )
    mail_providers: Sequence[str] = _listed(
        "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
    )
    shared_mailboxes: Sequence[str] = _listed(
        "abuse admin info no-reply noreply office postmaster sales support"
    )
    iban_countries: Sequence[str] = _listed(
        "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt ro se"
    )


# Keywords that typically precede PII, keyed by space-separated span kinds.
_CONTEXT_KEYWORDS = {
    "email masked_email": "contact correo courriel e-mail email kontakt mail reach write",
    "ip ipv6": "address client connected ip logged login user visitor",
    "card account iban": "account bank card carte compte cuenta iban karte konto mastercard tarjeta transfer visa",
    "phone local_phone": "call cell fax handy llame mobile móvil phone portable tel telefon teléfono téléphone",
    "national_id": "id insurance security ssn taxpayer",
    "birth_date": "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    "address": "address adresse deliver dirección habite home live lives resides ship vive wohnt",
}
_NAME_PREFIX_KEYWORDS = "contact dear dr frau herr madame miss monsieur mr mrs ms name name_is regards señor señora signed"
_NAME_SUFFIX_KEYWORDS = "a_dit aged died dijo lives sagte said says was_born wrote"
# Keywords that typically precede non-PII numbers, such as order or version numbers.
_NON_PII_KEYWORDS = "build doi invoice isbn model order part published release released serial sku updated version"
_NUMERIC_KINDS = (
    "ip",
    "card",
    "phone",
    "account",
    "local_phone",
    "national_id",
    "iban",
    "birth_date",
)
_VALIDATED_KINDS = ("card", "account", "local_phone", "iban", "ipv6")

# Card number prefixes and lengths for the major card schemes.
_CARD_SCHEMES = r"^(4\d{15}|(5[1-5]|2[2-7])\d{14}|3[47]\d{13}|6(011|5\d\d)\d{12})$"
# Private, loopback, link-local and broadcast addresses.
_RESERVED_ADDRESSES = r"^(0|10|127|169\.254|172\.(1[6-9]|2\d|3[01])|192\.168|255)\."

_DIGITS_SQL = "regexp_replace(span.text, '[^0-9]', '')"


def default_labelers(gazetteers: Gazetteers = Gazetteers()) -> tuple[Labeler, ...]:
    """Return the default labelers: three format checks, three lookups and three context checks."""
    context_rules = {
        kind: _preceded_by_sql(keywords)
        for kinds, keywords in _CONTEXT_KEYWORDS.items()
        for kind in kinds.split()
    }
    email_kinds = "email", "masked_email"
    mailbox, provider = (
        f"regexp_extract(span.text, r'{pattern}')"
        for pattern in (r"^([\w.+-]+)", r"(?:@|at[\])] ?)(\w+)")
    )
    first_word, last_word = (
        f"substring_index(replace(span.text, '-', ' '), ' ', {index})"
        for index in (1, -1)
    )
    return (
        Labeler(
            "usual_form",
            True,
            {
                "email": _rlike_sql(r"^[a-z0-9][\w.+-]*@[a-z0-9.-]+\.[a-z]{2,6}$"),
                "masked_email": _rlike_sql(r"\W(com|de|edu|es|fr|net|org|uk)$"),
                "ip": _rlike_sql(r"^[1-9]\d\d?\."),
                "phone": _rlike_sql(
                    r"^\+[1-9]\d{0,2}[ .-]?(\(\d{1,4}\))?[ .-]?\d{1,12}([ .-]\d{2,8}){0,4}$"
                ),
                "local_phone": _rlike_sql(
                    r"^\+|^\(\d{3}\)|^\d{3}-\d{3}-\d{4}$|^0\d([ .]\d\d){4}$"
                ),
                "national_id": _rlike_sql(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
                "address": _rlike_sql(
                    r"\b(avenue|boulevard|lane|road|rue|street)\b|stra(ß|ss)e "
                ),
            },
        ),
        Labeler("passes_check", True, dict.fromkeys(_VALIDATED_KINDS, "span.checked")),
        Labeler(
            "placeholder",
            False,
            dict.fromkeys(
                _NUMERIC_KINDS, _rlike_sql(r"(\d)\1{6}|1234567", _DIGITS_SQL)
            ),
        ),
        Labeler(
            "known_opening",
            True,
            {
                "name": _isin_sql(first_word, gazetteers.given_names),
                "iban": _isin_sql("left(span.text, 2)", gazetteers.iban_countries),
                "card": _rlike_sql(_CARD_SCHEMES, _DIGITS_SQL),
                "account": f"span.checked AND {_rlike_sql(_CARD_SCHEMES, _DIGITS_SQL)}",
            },
        ),
        Labeler(
            "known_ending",
            True,
            {"name": _isin_sql(last_word, gazetteers.surnames)}
            | dict.fromkeys(
                email_kinds, _isin_sql(provider, gazetteers.mail_providers)
            ),
        ),
        Labeler(
            "public_entry",
            False,
            {
                "name": " OR ".join(
                    _isin_sql(word, gazetteers.public_names)
                    for word in (first_word, last_word)
                ),
                "ip": _rlike_sql(_RESERVED_ADDRESSES),
            }
            | dict.fromkeys(
                email_kinds, _isin_sql(mailbox, gazetteers.shared_mailboxes)
            ),
        ),
        Labeler(
            "cue_before",
            True,
            context_rules
            | {
                "name": _rlike_sql(
                    rf"\b{_regex_alternation(_NAME_PREFIX_KEYWORDS)}\W{{1,3}}\z",
                    "span.before",
                )
            },
        ),
        Labeler(
            "cue_after",
            True,
            {
                "name": _rlike_sql(
                    rf"^,? {_regex_alternation(_NAME_SUFFIX_KEYWORDS)}\b", "span.after"
                )
            },
        ),
        Labeler(
            "impersonal_cue",
            False,
            dict.fromkeys(_NUMERIC_KINDS, _preceded_by_sql(_NON_PII_KEYWORDS)),
        ),
    )


def votes_sql(labelers: Sequence[Labeler]) -> str:
    """Build a SQL expression for a bitmask in which bit ``i`` is set if labeler ``i`` fires on ``span``."""
    if len(labelers) > 62:
        raise ValueError("there can be at most 62 labelers")
    bit_exprs = ["0L"]
    for i, labeler in enumerate(labelers):
        when_clauses = " ".join(
            f"WHEN '{kind}' THEN {rule}" for kind, rule in labeler.rules.items()
        )
        bit_exprs.append(f"IF(CASE span.kind {when_clauses} END, {1 << i}L, 0L)")
    return f"({' + '.join(bit_exprs)})"


def _rlike_sql(pattern: str, expr: str = "span.text") -> str:
    return f"{expr} RLIKE r'(?iU){pattern}'"


def _isin_sql(expr: str, words: Sequence[str]) -> str:
    quoted = ("'" + re.sub(r"['\\]", r"\\\g<0>", word) + "'" for word in words)
    return f"lower({expr}) IN ({', '.join(quoted)})" if words else "false"


def _regex_alternation(words: str) -> str:
    return f"({'|'.join(_listed(words))})"


def _preceded_by_sql(keywords: str) -> str:
    return _rlike_sql(
        rf"\b{_regex_alternation(keywords)}\b\.?[^0-9.\n]{{0,20}}\z", "span.before"
    )
