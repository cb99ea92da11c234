"""PII candidate extraction and the labeling functions that vote on each candidate.

Each PII kind has a high-recall regex that proposes spans. Five labelers then vote for, vote against, or abstain:
two use stricter patterns and checksums, one uses gazetteers, and two use context words. Any labeler may be noisy.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from lexibind.llm.identifiers import Span, digits, has_octets, passes_luhn

AGAINST, ABSTAIN, FOR = -1, 0, 1
LABELERS = ("pattern", "validity", "gazetteer", "cue", "counter_cue")

CONTEXT_CHARS = 48
CONTEXT_WORDS = 4

# Common given names and surnames in English, French, German and Spanish.
PERSON_WORDS = frozenset("""
    alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david elizabeth emily emma
    francisco hans james jane jean jennifer john jose juan julia klaus laura linda lucia luis maria marie mark
    mary michael nicolas patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william
    becker bernard brown davis dubois durand fernandez fischer garcia gonzalez johnson jones lopez martin martinez
    meyer miller moreau müller perez rodriguez sanchez schmidt schneider smith taylor wagner weber williams wilson
    """.split())

# Words that indicate a capitalised phrase is a location, an organisation, a date or the start of a sentence.
NON_PERSON_WORDS = frozenset("""
    agency airport association avenue bank bridge centre city college committee commons company corporation council
    county department east foundation general group hospital hotel inc institute international island lake library
    licence license ltd ministry mount museum national new north park policy public republic river road saint san
    school society south states station street the united university west
    monday tuesday wednesday thursday friday saturday sunday
    """.split())

# Personal email providers, role-based mailboxes, street types, and placeholder values for secrets.
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex".split()
)
ROLE_MAILBOXES = frozenset(
    "abuse admin help info noreply postmaster sales support webmaster".split()
)
STREET_WORDS = frozenset(
    "ave avenida avenue boulevard calle drive lane place platz rd road rue st street".split()
)
PLACEHOLDERS = frozenset(
    "changeme dummy example none null placeholder redacted required sample your".split()
)

# Issuer prefixes of the major card networks, IBAN country codes, and well-known API key prefixes.
CARD_ISSUERS = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = tuple(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
)
KEY_PREFIXES = ("AIza", "AKIA", "eyJ", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_WORD = re.compile(r"[^\W\d_]+")
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_ASSIGNMENT = r"""(?i:key|password|passwd|pwd|secret|token)["']? ?[:=] ?["']?"""

type Labeler = Callable[[str], int]


class PiiKind(NamedTuple):
    """Detection rules for one PII kind. Only texts that match the RE2 pattern ``trigger`` need to be scanned."""

    name: str
    trigger: str
    proposal: (
        str  # If the regex has capture groups, the last matched group is the span.
    )
    pattern: Labeler | None
    validity: Labeler | None
    gazetteer: Labeler | None
    cues: str
    counter_cues: str


class Candidate(NamedTuple):
    """A candidate span with one vote from each of the ``LABELERS``, plus its shape and context features."""

    span: Span
    votes: tuple[int, ...]
    traits: list[str]


def _make_regex_labeler(good: str, bad: str = "(?!)") -> Labeler:
    return lambda value: (
        AGAINST
        if re.fullmatch(bad, value)
        else FOR if re.fullmatch(good, value) else ABSTAIN
    )


def _make_gazetteer_labeler(
    good: frozenset[str], bad: frozenset[str] = frozenset()
) -> Labeler:
    def vote(value: str) -> int:
        words = set(_WORD.findall(value.lower()))
        return AGAINST if words & bad else FOR if words & good else ABSTAIN

    return vote


def _make_prefix_labeler(prefixes: tuple[str, ...]) -> Labeler:
    return lambda value: FOR if value.startswith(prefixes) else ABSTAIN


def _make_validity_labeler(is_valid: Callable[[str], bool]) -> Labeler:
    return lambda value: FOR if is_valid(value) else AGAINST


def _vote_on_ip_scope(address: str) -> int:
    """Vote using the IANA special-purpose registry, since private and reserved addresses do not identify a person."""
    try:
        return FOR if ipaddress.ip_address(address).is_global else AGAINST
    except ValueError:
        return AGAINST


def _has_iban_checksum(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _vote_on_randomness(secret: str) -> int:
    if len(set(secret)) < 5 or PLACEHOLDERS & set(_WORD.findall(secret.lower())):
        return AGAINST
    return (
        FOR
        if len(set(secret)) >= 8 and 0 < len(digits(secret)) < len(secret)
        else ABSTAIN
    )


PII_KINDS = (
    PiiKind(
        "email",
        trigger=r"@|[\[(]at[\])]",
        proposal=rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        pattern=_make_regex_labeler(rf".*{_DOT}[^\W\d_]{{2,24}}", bad=r".*[0-9]"),
        validity=None,
        gazetteer=_make_gazetteer_labeler(
            MAIL_PROVIDERS | PERSON_WORDS, ROLE_MAILBOXES
        ),
        cues="contact correo courriel email mail reach write",
        counter_cues="import install npm",
    ),
    PiiKind(
        "ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]|:[0-9A-Fa-f]*:",
        proposal=r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?!\w)",
        pattern=None,
        validity=_make_validity_labeler(
            lambda address: ":" in address or has_octets(address)
        ),
        gazetteer=_vote_on_ip_scope,
        cues="address client host ip ipv login visitor",
        counter_cues="build release section v version",
    ),
    PiiKind(
        "card",
        trigger="[0-9]{4}[ .-]?[0-9]{4}",
        proposal=r"(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})(?!\w)",
        pattern=_make_regex_labeler(
            r"(?:[0-9][ .-]?){15,16}", bad=r"([0-9])(?:[ .-]?\1)+"
        ),
        validity=_make_validity_labeler(passes_luhn),
        gazetteer=_make_prefix_labeler(CARD_ISSUERS),
        cues="amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa",
        counter_cues="barcode invoice isbn order serial timestamp tracking",
    ),
    PiiKind(
        "phone",
        trigger="[0-9][ .-]?[0-9]{2}[ .-][0-9]{2}",
        proposal=r"(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}"
        r"(?:[ .-][0-9]{2,8}){1,3}(?![\w-])",
        pattern=_make_regex_labeler(
            r"\+.*|\(.*|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}|0[1-9].{9,}",
            bad=r"[0-9]{4}([./-])[0-9]{2}\1[0-9]{2}.*|[0-9]{2}([./-])[0-9]{2}\2[0-9]{4}.*|(?:[0-9]+\.){3}[0-9]+",
        ),
        validity=lambda number: ABSTAIN if 10 <= len(digits(number)) <= 15 else AGAINST,
        gazetteer=None,
        cues="call cell fax llame mobile phone tel telefon telephone teléfono téléphone",
        counter_cues="date invoice isbn order pages scores serial total",
    ),
    PiiKind(
        "national_id",
        trigger="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        proposal=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        pattern=_make_regex_labeler(".*", bad=r"(?:000|666|9..)-.*|...-00-.*|.*-0000"),
        validity=None,
        gazetteer=None,
        cues="security social ssn taxpayer",
        counter_cues="invoice item order part serial",
    ),
    PiiKind(
        "iban",
        trigger="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        proposal=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        pattern=None,
        validity=_make_validity_labeler(_has_iban_checksum),
        gazetteer=_make_prefix_labeler(IBAN_COUNTRIES),
        cues="account bank compte cuenta iban konto pay transfer",
        counter_cues="order part serial tracking",
    ),
    PiiKind(
        "secret",
        trigger="|".join([_ASSIGNMENT, *KEY_PREFIXES]),
        proposal=rf"""{_ASSIGNMENT}([^\s"',;]{{6,}}+)|(?<![\w-])((?:{"|".join(KEY_PREFIXES)})[\w-]{{16,}}+)""",
        pattern=_make_regex_labeler(
            r"(?=.*[0-9])[\w+/=-]{20,}", bad=r"[$<{].*|.*[(\[].*|[^\W\d]+\.?"
        ),
        validity=_vote_on_randomness,
        gazetteer=_make_prefix_labeler(KEY_PREFIXES),
        cues="access api auth bearer passwd password private pwd secret token",
        counter_cues="cache example foreign primary public sort",
    ),
    PiiKind(
        "address",
        trigger=rf"[0-9],? (?:rue|avenue|{_CAPITALISED}) {_CAPITALISED}",
        proposal=rf"(?<![\w.,])[0-9]{{1,5}},? (?:rue|avenue|{_CAPITALISED})(?: {_CAPITALISED}){{1,3}}\b",
        pattern=None,
        validity=None,
        gazetteer=_make_validity_labeler(
            lambda address: not STREET_WORDS.isdisjoint(address.lower().split())
        ),
        cues="address adresse deliver habite live lives resides ship vive wohnt",
        counter_cues="chapter copyright figure since table",
    ),
    PiiKind(
        "name",
        trigger=f"(?:{_TITLE}|{_CAPITALISED} ){_CAPITALISED}",
        proposal=rf"\b(?:{_TITLE}({_CAPITALISED}(?: {_CAPITALISED})?)"
        rf"|(?!(?:Call|Contact|Dear|Hello|Hi) )({_CAPITALISED}(?: (?!{_TITLE}){_CAPITALISED}){{1,2}}))\b",
        pattern=None,
        validity=None,
        gazetteer=_make_gazetteer_labeler(PERSON_WORDS, NON_PERSON_WORDS),
        cues="dear dr frau herr mme mr mrs ms name named patient prof regards signed sincerely sr sra",
        counter_cues="brand chapter in near the under",
    ),
)


def find_candidates(
    text: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> Iterator[Candidate]:
    """Yield all PII candidates of the given ``kinds`` in ``text``. Spans of different kinds may overlap."""
    for kind in kinds:
        cues = set(kind.cues.split())
        counter_cues = set(kind.counter_cues.split())
        for match in re.finditer(kind.proposal, text):
            start, end = match.span(match.lastindex or 0)
            value = text[start:end]
            before = _WORD.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower())[
                -CONTEXT_WORDS:
            ]
            after = _WORD.findall(text[end : end + CONTEXT_CHARS].lower())[:2]
            votes = (
                *(
                    labeler(value) if labeler else ABSTAIN
                    for labeler in (kind.pattern, kind.validity, kind.gazetteer)
                ),
                FOR if cues.intersection(before) else ABSTAIN,
                AGAINST if counter_cues.intersection(before[-2:]) else ABSTAIN,
            )
            shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", value))[:24]
            features = [
                f"shape {shape}",
                *(f"after {word}" for word in before[-2:]),
                *(f"then {word}" for word in after),
            ]
            yield Candidate(Span(kind.name, start, end), votes, features)
