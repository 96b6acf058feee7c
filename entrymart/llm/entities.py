"""Detect PII in text with regular expressions and normalize mentions so that the same entity can be matched."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    rpad,
    sort_array,
    split,
    split_part,
    transform,
    when,
)

EMAIL = "email"
IP = "ip_address"
CARD = "card_number"
SSN = "social_security_number"
PHONE = "phone"
IBAN = "iban"
IPV6 = "ipv6_address"
MAC = "mac_address"
SECRET = "secret"
GIVEN_NAME = "given_name"
SURNAME = "surname"
# Entity kinds whose separators are ignored when comparing mentions.
NUMERIC_KINDS = (CARD, SSN, PHONE, IBAN, MAC)
NATIONAL_DIGITS = 10

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Greta Ingrid Isabel Jane "
    "Jennifer Jessica Julia Laura Linda Lucía Maria Mary Monika Olivia Patricia Priya Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Antoine Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph "
    "Juan Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Thomas William Wolfgang",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Well-known access key prefixes.
KEY_PREFIX = r"AKIA|gh[pos]_|sk-|xox[bp]-"
# European country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|RO|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

_ANY_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra)\.?|Miss|Herr|Frau|Mme|Madame|Monsieur|Señora?"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_INITIAL = r"(?:\p{Lu}\. )?"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_KEY_CHARACTER = r"[A-Za-z0-9_+/\-]"
_NAME_CHARACTER = r"[\p{L}\-]"
_NEVER, _NESTED_LETTERS = "(?!)", 4
_BEGINS = r"(?<![\p{L}\p{N}])"
_ENDS = r"(?![\p{L}\p{N}])"

# Entity kinds that can be recognized by format alone, in matching order.
_PATTERNS_BY_KIND = {
    EMAIL: r"[\p{L}\p{N}][\p{L}\p{N}._%+\-]{0,127}+@(?:[\p{L}\p{N}\-]{1,63}+\.){1,9}\p{L}{2,24}",
    IP: rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    CARD: r"\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{5}|(?<!\d\.)\d{15,16}",
    SSN: r"\d{3}-\d{2}-\d{4}",
    PHONE: r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}|\+\d(?:[ .\-]?\d){8,14}",
    IBAN: "|".join(
        rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ),
    # Match only global and local unicast addresses to avoid false positives on times and scope operators in code.
    IPV6: rf"(?=[23]\p{{XDigit}}{{3}}:\p{{XDigit}}|(?i:f[c-e]){_HEX_PAIR}:){_HEX_GROUP}"
    rf"(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})(?!:\p{{XDigit}})",
    # Require a hex letter, since six pairs of decimal digits could be a timestamp.
    MAC: rf"(?<!\b{_HEX_PAIR}[:\-])(?=[\d:\-]{{0,16}}[A-Fa-f]){_HEX_PAIR}"
    rf"(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})(?![:\-]{_HEX_PAIR}\b)",
}
_SECRET = (
    rf"(?={_KEY_CHARACTER}{{12}})(?:(?:{KEY_PREFIX})(?={_KEY_CHARACTER}{{16}})"
    rf"|(?<=[=:] ?[\"']?)(?<=(?i:key|password|secret|token)[\"']? ?[=:] ?[\"']?)(?=[A-Za-z_+/\-]{{0,99}}\d))"
    rf"{_KEY_CHARACTER}++"
)
# Match a known given name followed by a capitalised word, or a capitalised word that follows either a title or
# the previous match if that was a known or titled name. A middle initial may separate two names.
_AFTER_NAME = rf"(?<=\G {_INITIAL})(?<=(?:{_ANY_GIVEN_NAME}|{_BEGINS}(?:{_TITLE}) [\p{{L}}\-]{{2,31}}) {_INITIAL})"
_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?:(?=\p{{L}}++ {_INITIAL}{_CAPITALISED}{_ENDS})(?:{_ANY_GIVEN_NAME})"
    rf"|(?:{_AFTER_NAME}|(?<={_BEGINS}(?:{_TITLE}) )){_CAPITALISED})"
)
# A prefix lookahead rejects most words before the full patterns are tried.
_KINDS_BY_PREFIX = {
    r"[\d(+]": (IP, CARD, SSN, PHONE),
    r"[A-Z]{2}\d": (IBAN,),
    rf"{_HEX_GROUP}[:\-]": (IPV6, MAC),
}
_STRUCTURED_IDS = "|".join(
    f"(?={prefix})(?:{'|'.join(map(_PATTERNS_BY_KIND.get, kinds))})"
    for prefix, kinds in _KINDS_BY_PREFIX.items()
)
BASE_MENTION_PATTERN = rf"{_BEGINS}(?:{_PATTERNS_BY_KIND[EMAIL]}|{_SECRET}|{_STRUCTURED_IDS}|{_NAME}){_ENDS}"


def build_mention_pattern(text: Column) -> Column:
    """Extend `BASE_MENTION_PATTERN` with the names it finds in ``text``, so standalone occurrences also match."""
    mentions = array_distinct(regexp_extract_all(text, lit(BASE_MENTION_PATTERN), 0))
    names = F.filter(mentions, lambda mention: mention.rlike(rf"\A{_CAPITALISED}\z"))
    return concat(
        lit(f"{BASE_MENTION_PATTERN}|{_BEGINS}(?=\\p{{Lu}})"),
        _build_trie_pattern(names),
        lit(_ENDS),
    )


def _build_trie_pattern(names: Column) -> Column:
    """Build a longest-match regex for ``names``, nested by common prefix so each word tries few alternatives."""
    alternatives = array_join(array_prepend(sort_array(names, asc=False), _NEVER), " ")
    for prefix_length in range(1, _NESTED_LETTERS + 1):
        shared_prefix_pattern = rf" ({_NAME_CHARACTER}{{{prefix_length}}}){_NAME_CHARACTER}*+(?: \1{_NAME_CHARACTER}*+)++"
        alternatives = regexp_replace(
            alternatives, shared_prefix_pattern, f"|(?=$1)(?:{_NEVER}$0)"
        )
    return concat(lit("(?:"), replace(alternatives, lit(" "), lit("|")), lit(")"))


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of a matched mention."""
    patterns = {**_PATTERNS_BY_KIND, GIVEN_NAME: _ANY_GIVEN_NAME, SURNAME: _CAPITALISED}
    return coalesce(
        *(
            when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
            for kind, pattern in patterns.items()
        ),
        lit(SECRET),
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form: lowercased, with separators and dialling codes stripped from numbers."""
    lowercased = lower(mention)
    alphanumeric = regexp_replace(lowercased, r"\P{Alnum}", "")
    return (
        when(kind == PHONE, right(alphanumeric, lit(NATIONAL_DIGITS)))
        .when(kind.isin(*NUMERIC_KINDS), alphanumeric)
        .when(kind == IPV6, _expand_ipv6(lowercased))
        .otherwise(lowercased)
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to 32 hex digits, restoring any omitted zeros."""
    halves = (split(split_part(address, lit("::"), lit(half)), ":") for half in (1, 2))
    head, tail = (
        array_join(transform(groups, lambda group: lpad(group, 4, "0")), "")
        for groups in halves
    )
    return when(
        address.contains("::"), concat(rpad(head, 32 - F.length(tail), "0"), tail)
    ).otherwise(head)
