"""PII type definitions: candidate patterns, validators, and the gazetteers and context keywords used by labelers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER_MATCH_PATTERN = "(?!)"

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Daniel David Elizabeth Emily Emma Hans
    Isabelle James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Manuel Maria Marie Mary
    María Michael Michel Nathalie Nicolas Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García González Johnson Jones
    Laurent Lefebvre López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Schmidt Schneider Smith
    Sánchez Taylor Wagner Weber Williams Wilson
""".split()

# Words indicating that a name refers to a place or an institution.
INSTITUTIONS = "Airport Avenue Bank Bridge College Company Foundation Hospital Hotel Museum Park School Street".split()

# Context keywords suggesting that the following number or code is not a personal identifier.
NON_PII_CUES = "build checksum commit digest hash invoice isbn md5 order part release serial sha1 sha256 sku version"

_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Mme|Herr|Frau|Sra?)\.?"
_NAME = r"\p{Lu}\p{Ll}{1,20}+"
_KEY_PREFIX = "(?:AKIA|AIza|ghp_|sk-|sk_live_|xox[abp]-)"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type. Candidates are the leftmost non-overlapping matches of ``pattern``.

    Patterns are possessive and anchored at the start of a run, so they match in linear time without stack growth.
    They only run on texts that match ``trigger``. The regex labeler votes using ``is_valid``. The gazetteer labeler
    votes positive if a value matches ``known`` and negative if it matches ``impersonal``. The context labeler votes
    positive if a value closely follows one of the ``cues``. Valid candidates of a base type are accepted without votes.
    """

    name: str
    pattern: str
    trigger: str
    is_valid: Callable[[Column], Column]
    cues: str
    known: str = NEVER_MATCH_PATTERN
    impersonal: str = NEVER_MATCH_PATTERN
    is_base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.concat(value, F.lit(".")).rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\.){4}$"
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    has_valid_checksum = (
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), has_valid_checksum
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    rotated = F.concat(F.substring(value, 5, 60), F.substring(value, 1, 4))
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _looks_random(value: Column) -> Column:
    """Check for a mix of letters and digits. Abstain on plain hexadecimal, which is as often a checksum as a key."""
    has_letters_and_digits = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(~has_letters_and_digits, False).when(value.rlike("[G-Zg-z]"), True)


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        is_valid=lambda value: value.isNotNull(),
        cues="contact correo courriel email mail reach write",
        known=r"(?i)@(?:aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\.",
        impersonal="(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger="[0-9]",
        is_valid=_is_ipv4_address,
        cues="address client host ip login visitor",
        impersonal=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger="[0-9]",
        is_valid=_passes_luhn,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        known=r"^(?:3[47]|4[0-9]|5[1-5]|6[05])(?:[ -]?[0-9]){13,14}$",
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="[0-9]",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        known=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trigger="[0-9]",
        is_valid=lambda value: F.when(value.rlike(r"^\(?[01]"), False).when(
            value.rlike("[(.-]"), True
        ),
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="security social ssn",
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        trigger="[0-9]",
        is_valid=_passes_mod_97,
        cues="account compte cuenta iban konto transfer",
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    PiiKind(
        "secret",
        rf"(?<![\w-])(?:{_KEY_PREFIX}[\w-]{{16,}}+|[0-9A-Fa-f]{{32,}}+(?![\w-]))",
        trigger="[0-9]",
        is_valid=_looks_random,
        cues="apikey authorization bearer key passwd password secret token",
        known=f"^{_KEY_PREFIX}",
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![\w.])[\w.]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        trigger=r"[\[(]",
        is_valid=lambda value: value.rlike("[A-Za-z]{2}$"),
        cues="contact correo courriel email mail reach write",
        known=r"(?i)\b(?:aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b",
    ),
    PiiKind(
        "name",
        rf"(?=[A-Z])(?<!\p{{L}})(?:{_TITLE}(?: {_NAME}){{1,2}}|(?:{'|'.join(GIVEN_NAMES)}) {_NAME})(?!\p{{L}})",
        trigger="[A-Z]",
        is_valid=lambda value: F.when(value.rlike(f"^{_TITLE} "), True),
        cues="author contact dear name named patient regards signed sincerely",
        known=rf"\b(?:{'|'.join(GIVEN_NAMES)}) | (?:{'|'.join(FAMILY_NAMES)})$",
        impersonal=rf" (?:{'|'.join(INSTITUTIONS)})$",
    ),
)
