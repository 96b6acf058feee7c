"""Column expressions that derive a format-preserving surrogate from an entity and a secret key."""

import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from entrymart.llm import entities

# Later attempts relax the length constraint so that collisions can't exhaust a small value space.
FORMAT_PRESERVING_ATTEMPTS = 8

# (pattern, replacement alphabet) pairs. Each character uses the first pattern it matches.
_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجدرسفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזלסקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周明华文平安"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "かきくさしたなはまみやら"),
    (r"\p{IsHangul}", "김이박최정강조윤민서준현"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
_HEXADECIMAL = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))
_NONZERO_HEXADECIMAL = (("[1-9]", "123456789"), ("[a-f]", "abcdef"))
# Gendered surname suffixes in Slavic languages and Greek.
_GENDERED_ENDING = (
    r"(?<=..)(?:[oe]va?|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η)\z"
)


def derive_seed(key: str, *parts: Column) -> Column:
    """Return a keyed hash of ``parts`` that cannot be computed without the secret key."""
    return sha2(concat(lit(key), sha2(concat_ws("\n", lit(key), *parts), 256)), 256)


def generate_surrogate(
    kind: Column, normalized: Column, seed: Column, key: str, attempt: int
) -> Column:
    """Generate a candidate surrogate for an entity, in the form produced by `entities.normalize_mention`."""
    extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)

    def randomize_body(
        value: Column, prefix_pattern: str = r"\A", suffix_pattern: str = r"\z"
    ) -> Column:
        prefix, suffix = (
            regexp_extract(value, pattern, 0)
            for pattern in (prefix_pattern, suffix_pattern)
        )
        body = substring(
            value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
        )
        return concat(
            prefix,
            _randomize(concat(body, repeat(left(body, lit(1)), extra_length)), seed),
            suffix,
        )

    # Seed by host so that addresses in the same domain share a surrogate domain.
    host, tld = (
        regexp_extract(normalized, r"@(.*)(\.[^.]*)", group) for group in (1, 2)
    )
    domain = concat(lit("@"), _randomize(host, derive_seed(key, host)), tld)
    surrogates_by_kind = {
        entities.EMAIL: concat(
            randomize_body(substring_index(normalized, "@", 1)), domain
        ),
        entities.IP: _randomize_octets(normalized, seed, any_length=extra_length > 0),
        entities.IPV6: _randomize_hex_digits(
            normalized, seed, keep_zeros=not extra_length
        ),
        entities.IBAN: _with_iban_check_digits(
            randomize_body(normalized, prefix_pattern=r"\A.{4}")
        ),
        entities.CARD: _with_luhn_check_digit(
            randomize_body(normalized, prefix_pattern=r"\A.")
        ),
        entities.PHONE: randomize_body(normalized, prefix_pattern=r"\A."),
        entities.SECRET: randomize_body(
            normalized, prefix_pattern=rf"\A(?i:{entities.KEY_PREFIX})"
        ),
        entities.SURNAME: randomize_body(normalized, suffix_pattern=_GENDERED_ENDING),
        entities.GIVEN_NAME: _substitute_given_name(normalized, key),
    }
    return coalesce(
        *(when(kind == name, value) for name, value in surrogates_by_kind.items()),
        randomize_body(normalized),
    )


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's capitalization, separators and dialling code to the surrogate."""
    mention_digits = regexp_replace(mention, r"\D", "")
    country_code = when(
        kind == entities.PHONE,
        left(mention_digits, length(mention_digits) - entities.NATIONAL_DIGITS),
    )
    formatted = (
        when(
            kind.isin(*entities.NUMERIC_KINDS),
            _substitute_symbols(
                mention, r"\p{Alnum}", concat_ws("", country_code, surrogate)
            ),
        )
        .when(kind == entities.IPV6, _format_ipv6_like(mention, surrogate))
        .otherwise(surrogate)
    )
    cased_chars = zip_with(
        split(formatted, ""),
        split(mention, ""),
        lambda new, old: when(old != lower(old), upper(new)).otherwise(new),
    )
    return array_join(cased_chars, "")


def _substitute_symbols(mention: Column, pattern: str, replacements: Column) -> Column:
    """Replace each character of the mention that matches ``pattern`` with the next one from ``replacements``."""
    parts = zip_with(
        split(mention, pattern),
        split(replacements, ""),
        lambda separator, char: concat_ws("", separator, char),
    )
    return array_join(parts, "")


def _format_ipv6_like(address: Column, digits: Column) -> Column:
    """Format 32 hex digits like ``address`` if their nonzero digit counts match, otherwise as fully expanded IPv6."""
    nonzero_pattern = "[^0:]"
    nonzero_digits = replace(digits, lit("0"))
    counts_match = regexp_count(address, lit(nonzero_pattern)) == length(nonzero_digits)
    expanded = regexp_replace(digits, "(.{4})(?=.)", "$1:")
    return when(
        counts_match, _substitute_symbols(address, nonzero_pattern, nonzero_digits)
    ).otherwise(expanded)


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _randomize(value: Column, seed: Column) -> Column:
    """Randomize each letter and digit within its alphabet. Long hex strings remain valid hex."""
    hex_result, default_result = (
        _randomize_within_alphabets(alphabets, value, seed)
        for alphabets in (_HEXADECIMAL, _ALPHABETS)
    )
    return when(value.rlike(r"\A[0-9a-f\-]{12,}\z"), hex_result).otherwise(
        default_result
    )


def _randomize_within_alphabets(
    alphabets: tuple[tuple[str, str], ...], value: Column, seed: Column
) -> Column:
    def randomize_character(character: Column, position: Column) -> Column:
        alphabet = coalesce(
            *(when(character.rlike(pattern), pool) for pattern, pool in alphabets),
            character,
        )
        return substring(
            alphabet, _random_index(seed, position, length(alphabet)) + 1, 1
        )

    return array_join(transform(split(value, ""), randomize_character), "")


def _randomize_hex_digits(address: Column, seed: Column, keep_zeros: bool) -> Column:
    """Randomize an IPv6 address, preserving the first group because it indicates the address scope."""
    suffix = substring(address, 5, 28) if keep_zeros else lit("1" * 28)
    return concat(
        substring(address, 1, 4),
        _randomize_within_alphabets(_NONZERO_HEXADECIMAL, suffix, seed),
    )


def _randomize_octets(address: Column, seed: Column, any_length: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, num_choices = (
            get(lit(by_length), length(octet) - 1)
            for by_length in ([0, 10, 100], [10, 90, 156])
        )
        return (
            _random_index(seed, position, lit(256))
            if any_length
            else min_value + _random_index(seed, position, num_choices)
        )

    return array_join(
        transform(split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""
    body = left(number, length(number) - 1)
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = split(reverse(body), "").cast("array<int>")
    terms = transform(
        digits,
        lambda digit, position: when(position % 2 == 0, get(doubled, digit)).otherwise(
            digit
        ),
    )
    return concat(
        body,
        pmod(-aggregate(terms, lit(0), lambda total, term: total + term), 10).cast(
            "string"
        ),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    """Replace the IBAN's third and fourth characters with valid mod-97 check digits."""
    country_code = substring(iban, 1, 2)
    account = substr(iban, lit(5))
    chars = split(concat(account, country_code, lit("00")), "")
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
    return concat(country_code, format_string("%02d", 98 - remainder), account)


def _substitute_given_name(normalized: Column, key: str) -> Column:
    """Map each given name to the next one of the same script and gender in HMAC order, wrapping around."""
    names, successors = [], []
    for pool in entities.GIVEN_NAMES.values():
        shuffled_names = sorted(
            pool.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        names += shuffled_names
        successors += [*shuffled_names[1:], shuffled_names[0]]
    return try_element_at(map_from_arrays(lit(names), lit(successors)), normalized)
