"""Tests that PII surrogates preserve type, format, uniqueness and coreference. All names, numbers and keys are fake."""

import ipaddress
import re
import string
from itertools import product

import pytest
from pyspark.sql.functions import lit, regexp_extract_all

from entrymart.llm import entities, queries
from entrymart.llm.surrogates import replace_personal_data
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.samples import LARGE_SCALE_OPTIONS, table

KEY = "made-up key"
MENTIONS = {
    "ann.lee7@mail.example.com": entities.EMAIL,
    "ANN.LEE7@Mail.Example.com": entities.EMAIL,
    "bob@mail.example.com": entities.EMAIL,
    "+1 (202) 555-0143": entities.PHONE,
    "202.555.0143": entities.PHONE,
    "+44 20 7946 0958": entities.PHONE,
    "4111 1111 1111 1111": entities.CARD,
    "4111111111111111": entities.CARD,
    "192.0.2.44": entities.IP,
    "123-45-6789": entities.SSN,
    "ghp_madeUp0madeUp1madeUp2": entities.SECRET,
    "GB82 WEST 1234 5698 7654 32": entities.IBAN,
    "GB82WEST12345698765432": entities.IBAN,
    "DE00 1234 5678 9012 3456 78": entities.IBAN,
    "2001:db8::8a2e:370:7334": entities.IPV6,
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": entities.IPV6,
    "00:00:5e:00:53:af": entities.MAC,
    "00-00-5E-00-53-AF": entities.MAC,
}
PEOPLE = "Mary Holt met John Holt. Later Dr. Quinn wrote to Mary and Holt. Анна Петрова, Иван Петров, Ελένη Παπά."
TOKEN = "0123456789abcdef0123456789abcdef"
CLEAN = "On 2016-04-01 Mary said: version 1.2.3.4.5 costs 3.141592653589793 at 999.1.1.1, key: internationalization."
TEXTS = [
    *(f"Use {mention}, or «{mention}»." for mention in MENTIONS),
    PEOPLE,
    f'api_token = "{TOKEN}"',
    CLEAN,
]


def _pseudonymize(spark, texts, key=KEY):
    return sorted(replace_personal_data(documents(spark, texts), key).collect())


def _entity_values(row):
    return [row.text[span.start : span.start + span.length] for span in row.entities]


def _shape(text):
    return "".join(
        "9" if ch.isdigit() else "A" if ch.isupper() else "a" if ch.islower() else ch
        for ch in text
    )


@pytest.fixture(scope="module")
def rewritten(spark):
    return _pseudonymize(spark, TEXTS)


@pytest.fixture(scope="module")
def surrogates(rewritten):
    return {
        mention: _entity_values(row)[0] for mention, row in zip(MENTIONS, rewritten)
    }


def test_replaces_only_pii_mentions_and_preserves_format(rewritten, surrogates):
    for (mention, kind), row in zip(MENTIONS.items(), rewritten):
        surrogate = surrogates[mention]
        assert (
            row.text == f"Use {surrogate}, or «{surrogate}»."
            and [span.kind for span in row.entities] == [kind] * 2
        )
        assert surrogate != mention and _shape(surrogate) == _shape(mention)
    assert (
        re.fullmatch('api_token = "[0-9a-f]{32}"', rewritten[-2].text)
        and TOKEN not in rewritten[-2].text
    )
    assert (rewritten[-1].text, rewritten[-1].entities) == (CLEAN, [])


def test_format_variants_of_same_entity_get_consistent_surrogates(surrogates):
    lower, upper, same_domain, international, national, _, spaced, compact, *_ = (
        surrogates.values()
    )
    assert (
        lower == upper.lower()
        and lower.split("@")[1] == same_domain.split("@")[1] != "mail.example.com"
    )
    assert re.sub(r"\D", "", international) == "1" + national.replace(".", "")
    assert spaced.replace(" ", "") == compact


def test_surrogates_are_valid_for_entity_type(surrogates):
    card = surrogates["4111111111111111"]
    assert (
        card[0] == "4"
        and sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card)
        )
        % 10
        == 0
    )
    assert ipaddress.ip_address(surrogates["192.0.2.44"])
    assert (
        surrogates["+44 20 7946 0958"].startswith("+44 ")
        and surrogates["ghp_madeUp0madeUp1madeUp2"][:4] == "ghp_"
    )


def test_iban_surrogates_pass_checksum_and_preserve_country_code(surrogates):
    spaced, compact, german = (
        value
        for mention, value in surrogates.items()
        if MENTIONS[mention] == entities.IBAN
    )
    assert spaced.replace(" ", "") == compact and (compact[:2], german[:2]) == (
        "GB",
        "DE",
    )
    for iban in (compact, german.replace(" ", "")):
        assert (
            int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
            == 1
        )


def test_network_address_variants_map_to_same_valid_address(surrogates):
    compressed, expanded = (
        value
        for mention, value in surrogates.items()
        if MENTIONS[mention] == entities.IPV6
    )
    assert ipaddress.ip_address(compressed) == ipaddress.ip_address(expanded)
    colon_mac, hyphen_mac = (
        value
        for mention, value in surrogates.items()
        if MENTIONS[mention] == entities.MAC
    )
    assert bytes.fromhex(colon_mac.replace(":", "")) == bytes.fromhex(
        hyphen_mac.replace("-", "")
    )


def test_short_ipv6_addresses_do_not_exhaust_surrogate_space(spark):
    originals = [f"fe80::{suffix:x}" for suffix in range(1, 16)]
    replacements = {
        ipaddress.ip_address(row.text) for row in _pseudonymize(spark, originals)
    }
    assert len(replacements - set(map(ipaddress.ip_address, originals))) == 15 and all(
        ip.is_link_local for ip in replacements
    )


def test_mention_pattern_matches_full_names_without_false_positives(spark):
    cases = {
        "Ask Dr. Xavier Holt About It": ["Xavier", "Holt"],
        "Mary K. Holt and Prof. Anne-Lise T. Quinn": [
            "Mary",
            "Holt",
            "Anne-Lise",
            "Quinn",
        ],
        "Dr. Quinn. Then nobody came": ["Quinn"],
        "At 12:30:45 on 16-04-01-12-30-45, dead::beef gave rows[2016::4]": [],
        "The digest 0a:1b:2c:3d:4e:5f:6a:7b of part DE12 ABCD": [],
    }
    matches_df = documents(spark, cases).select(
        "text", regexp_extract_all("text", lit(entities.BASE_MENTION_PATTERN), 0)
    )
    assert dict(matches_df.collect()) == cases


def test_name_surrogates_preserve_gender_script_and_shared_surnames(rewritten):
    mary, holt, john, john_surname, quinn, mary_again, holt_again, *others = (
        _entity_values(rewritten[-3])
    )
    anna, petrova, ivan, petrov, *greek = others
    pools = {
        name: pool
        for pool, names in entities.GIVEN_NAMES.items()
        for name in names.split()
    }
    for original, surrogate in {
        "Mary": mary,
        "John": john,
        "Анна": anna,
        "Иван": ivan,
        "Ελένη": greek[0],
    }.items():
        assert surrogate != original and pools[surrogate] == pools[original]
    assert (
        mary == mary_again
        and holt == john_surname == holt_again
        and len({holt, quinn, "Holt", "Quinn"}) == 4
    )
    assert re.fullmatch(
        "[А-Я][а-я]{3}ова [А-Я][а-я]{3}ов [Α-Ω][α-ω]{3}",
        f"{petrova} {petrov} {greek[1]}",
    )


def test_standalone_names_with_shared_prefix_match_as_whole_words(spark):
    text = "Dr. Ann, Dr. Anne, Dr. Anne-Lise, Dr. An, Dr. Ödön: Anne-Lise, Anna, Anne, Ann, An, Annex, Ödön, Öl."
    (row,) = _pseudonymize(spark, [text])
    ann, anne, anne_lise, an, odon, *_ = _entity_values(row)
    assert row.text.endswith(
        f": {anne_lise}, Anna, {anne}, {ann}, {an}, Annex, {odon}, Öl."
    )


def test_handles_thousands_of_names_in_one_document(spark):
    names = [
        "".join(parts).title() + "berg"
        for parts in product("bdfgklmnprstwz", "aeiou", repeat=2)
    ]
    line = "Dr. {} <{}> signs as {}. Nobody else.\n"
    (row,) = _pseudonymize(
        spark,
        [
            "".join(
                line.format(name, f"{name.lower()}@example.com", name) for name in names
            )
        ],
    )
    values = _entity_values(row)
    assert (
        row.text == (line * len(names)).format(*values) and values[::3] == values[2::3]
    )
    assert len(set(values) - set(names)) == 2 * len(names)


def test_surrogates_depend_on_key_but_not_partitioning(spark, configure, rewritten):
    assert not set(
        _entity_values(_pseudonymize(spark, TEXTS[:1], "another key")[0])
    ) & set(_entity_values(rewritten[0]))
    configure(LARGE_SCALE_OPTIONS)
    assert (
        sorted(
            replace_personal_data(documents(spark, TEXTS).repartition(7), KEY).collect()
        )
        == rewritten
    )


def test_surrogates_in_dense_value_spaces_are_unique_and_disjoint_from_originals(spark):
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(3) for b in range(10) for c in range(10)
    ]
    originals = [*addresses, *(f"{digit}@example.com" for digit in string.digits)]
    replacements = [row.text for row in _pseudonymize(spark, originals * 2)]
    assert replacements[: len(originals)] == replacements[len(originals) :]
    assert len(set(replacements)) == len(originals) and set(replacements).isdisjoint(
        originals
    )


def test_query_replaces_all_pii_and_leaves_clean_text_unchanged(
    spark, data_root, capsys
):
    pii_pattern = r"\w+\.\d+@\S+(?i:\.com)|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    before = dict(
        spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.surrogate_texts(spark, str(data_root / "sf0.01"))
    after = {row.doc_id: row for row in result_df.collect()}
    assert after.keys() == before.keys()
    for doc_id, text in before.items():
        matches, row = re.findall(pii_pattern, text), after[doc_id]
        assert len(matches) == row.n_entities and not any(
            value in row.text for value in matches
        )
        assert matches or row.text == text
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows(spark):
    clean_df = edge_case_documents(spark)
    pii_row = (
        None,
        f"bob@example.com {LONG_TEXT} {'x' * 100_000} bob@example.com",
        None,
        None,
    )
    df = clean_df.union(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, [pii_row] * 2))
    )
    result_df = replace_personal_data(df.selectExpr("0 AS entities", "*"), KEY)
    assert_rows(result_df.filter("size(entities) = 0").drop("entities"), clean_df)
    first, second = result_df.filter("size(entities) > 0").collect()
    assert (
        first == second
        and first.text
        == pii_row[1].replace("bob@example.com", _entity_values(first)[0])
        != pii_row[1]
    )
    assert first.row == "row" and replace_personal_data(df.limit(0), KEY).isEmpty()
