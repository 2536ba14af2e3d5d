"""PII kind definitions: candidate regexes, validators, and positive and negative evidence.

All quantifiers are bounded or possessive to prevent catastrophic backtracking and stack overflows
in the JVM regex engine.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    transform,
    when,
)

from cartwright.llm.arrays import total
from cartwright.llm.text import words

Test = Callable[[Column], Column]

_NEVER_MATCH = "(?!)"


@dataclass(frozen=True)
class EvidencePatterns:
    """Regexes for positive (``pro``) and negative (``con``) evidence. ``con`` takes precedence."""

    pro: str = _NEVER_MATCH
    con: str = _NEVER_MATCH


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        name: Label assigned to matching spans.
        candidate: High-recall regex that also matches many false positives.
        layout: Strict format patterns for the value.
        gazetteer: Known terms to look for within the value.
        context: Keywords shortly before the value, matched case-insensitively.
        checksum: Checksum or consistency check, for the kinds that have one.
    """

    name: str
    candidate: str
    layout: EvidencePatterns = EvidencePatterns()
    gazetteer: EvidencePatterns = EvidencePatterns()
    context: EvidencePatterns = EvidencePatterns()
    checksum: Test | None = None


def _one_of(terms: str) -> str:
    return rf"\b(?:{'|'.join(terms.split())})\b"


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    return total(transform(reverse(words(value, "[0-9]")), weight_digit)) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return aggregate(words(rotated, "[A-Z0-9]"), lit(0), update_remainder) == 1


def _has_valid_octets(address: Column) -> Column:
    invalid_octet_pattern = (
        r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
    )
    return address.contains(":") | ~address.rlike(invalid_octet_pattern)


# Regex and validator per kind. Valid matches are always reported, regardless of the classifier.
RULE_BASED_KINDS: dict[str, tuple[str, Test]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _digit_count(value).between(16, 19) & _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(8, 15),
    ),
}

# Gazetteers: common given names, and words that rule out a capitalized pair as a person's name.
_GIVEN_NAMES = _one_of(
    "Ahmed Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Charles "
    "Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco George Hans Helen "
    "Isabel James Jane Javier Jean Jennifer Jessica John Jorge Joseph Juan Julia Karen Klaus Laura "
    "Linda Lisa Lucas Luis Manuel Maria Marie Martin Mary Matthew Michael Michel Miguel Mohammed "
    "Nancy Nicolas Olivia Patricia Paul Pedro Peter Pierre Priya Richard Robert Sarah Sofia Sophie "
    "Stefan Steven Susan Thomas Wei William"
)
_NON_PERSON_WORDS = _one_of(
    "The Of And For Avenue Bank City College Company County Foundation Hospital Inc Institute "
    "License Ltd Museum New Park Public Road Saint School States Street United University"
)
# Common top-level domains, country calling codes, card prefixes, IBAN countries and street types.
_TOP_LEVEL_DOMAINS = _one_of(
    "com org net edu gov info io co uk de fr es it nl ca au br in jp"
)
_CALLING_CODES = _one_of(
    "1 7 31 32 33 34 39 41 43 44 46 48 49 52 54 55 57 61 81 82 86 91"
)
_CARD_ISSUERS = "(?:2[2-7]|3[04-8]|4|5[1-5]|6011|6[245])"
_IBAN_COUNTRIES = "(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
_STREET_TYPES = _one_of(
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Way"
)
_MONTHS = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

_NAME_CONTEXT_WORDS = _one_of(r"mr mrs ms dr prof herr frau dear name name\sis")
_NON_PII_NUMBER_CONTEXT_WORDS = _one_of(
    "order invoice serial tracking ticket isbn sku reference version total"
)
_ONE_DIGIT_REPEATED = r"^\D*+(\d)(?:\D*+\1)++$"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_AT = r"(?:@| ?[\[(](?:at|AT)[\])] ?| at (?=\S{1,63}+ dot ))"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?| dot )"
_DOMAIN_LABEL = r"[\p{L}\d-]{1,63}+"

# Order matters: if two kinds match at the same offset, the one listed first takes precedence.
KINDS = (
    PiiKind(
        "email",
        rf"[\p{{L}}\d._%+-]{{1,64}}+{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,8}}",
        layout=EvidencePatterns(r"\P{L}\p{L}{2,}$"),
        gazetteer=EvidencePatterns(
            f"{_TOP_LEVEL_DOMAINS}$", f"^no-?reply|{_one_of('png jpg gif svg js css')}$"
        ),
        context=EvidencePatterns(_one_of("e-?mail mail contact write correo courriel")),
    ),
    PiiKind(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}|\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}",
        layout=EvidencePatterns(
            r"\.|::|(?::[^:]++){7}", r"^\p{XDigit}{1,2}(?::\p{XDigit}{2})++$"
        ),
        gazetteer=EvidencePatterns(con=r"^(?:0|127|255)\."),
        context=EvidencePatterns(
            _one_of("ip ipv6 address host server client"),
            _one_of("version release section"),
        ),
        checksum=_has_valid_octets,
    ),
    PiiKind(
        "card",
        r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        # Unseparated digits could be any serial number, so only grouped digits are positive evidence.
        layout=EvidencePatterns("[ -]", _ONE_DIGIT_REPEATED),
        gazetteer=EvidencePatterns(f"^{_CARD_ISSUERS}", f"^(?!{_CARD_ISSUERS})"),
        context=EvidencePatterns(
            _one_of("card visa mastercard amex tarjeta carte karte"),
            _NON_PII_NUMBER_CONTEXT_WORDS,
        ),
        checksum=_passes_luhn,
    ),
    PiiKind(
        "ssn",
        r"\d{3}[ -]\d{2}[ -]\d{4}",
        layout=EvidencePatterns(r"^\d++-\d++-", "^(?:000|666|9)|[ -]00[ -]|0000$"),
        context=EvidencePatterns(
            _one_of("ssn social security taxpayer"), _NON_PII_NUMBER_CONTEXT_WORDS
        ),
    ),
    PiiKind(
        "birth_date",
        rf"\d{{4}}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|\d\d? {_MONTHS} |{_MONTHS} \d\d?, )\d{{4}}",
        context=EvidencePatterns(
            _one_of("born birth birthday dob geboren naissance nacimiento")
        ),
    ),
    PiiKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\) ?|\d{1,4}[ .-])\d{2,8}(?:[ .-]\d{2,8}){1,4}|\d{10,11}",
        layout=EvidencePatterns(
            r"^\+|^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$", _ONE_DIGIT_REPEATED
        ),
        gazetteer=EvidencePatterns(rf"^\+{_CALLING_CODES}"),
        context=EvidencePatterns(
            _one_of("phone telephone tel call mobile fax telefon"),
            _NON_PII_NUMBER_CONTEXT_WORDS,
        ),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?",
        gazetteer=EvidencePatterns(f"^{_IBAN_COUNTRIES}"),
        context=EvidencePatterns(
            _one_of("iban account bank konto cuenta compte"),
            _NON_PII_NUMBER_CONTEXT_WORDS,
        ),
        checksum=_passes_mod_97,
    ),
    PiiKind(
        "secret",
        r"(?=[\w-]{20})(?=[\w-]{0,40}?\d)(?=[\w-]{0,40}?[A-Za-z])[\w-]{20,256}+",
        layout=EvidencePatterns("^[A-Z]{4}[A-Z0-9]{16}$", r"^(?:[a-z]++[_-]){3}"),
        gazetteer=EvidencePatterns(
            "^(?:AKIA|ASIA|AIza|gh[opsu]_|sk[_-]|xox[abp]-|glpat-)"
        ),
        context=EvidencePatterns(
            "token|secret|password|key|bearer",
            _one_of("commit checksum hash digest sha1 sha256"),
        ),
    ),
    PiiKind(
        "address",
        rf"\d{{1,5}}+(?: {_CAPITALISED}){{2,4}}",
        gazetteer=EvidencePatterns(_STREET_TYPES),
        context=EvidencePatterns(
            _one_of("address lives? resides? located ship deliver")
        ),
    ),
    PiiKind(
        "name",
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)? {_CAPITALISED}(?! {_CAPITALISED})",
        layout=EvidencePatterns(r" \p{Lu}\. ", r"^(\S++) \1$"),
        gazetteer=EvidencePatterns(f"^{_GIVEN_NAMES}", _NON_PERSON_WORDS),
        context=EvidencePatterns(rf"{_NAME_CONTEXT_WORDS}\W{{1,3}}$"),
    ),
)
