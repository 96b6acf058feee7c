"""Generate synthetic input tables with deliberate data quality issues.

The tables are small but far dirtier than real data. They are also skewed: one visit ID and one
admission number each account for about a third of the records.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from entrymart import schemas
from tests.samples import day_count

# Maps each column to (typical values, dirty values). Null is an implicit dirty value for every column.
ValuePools = Mapping[str, tuple[Sequence, Sequence]]

LONG_TEXT = "é" * 26

CODE_LIST = f"""\
libname library 'made up' ;
/* i94res in lower case opens nothing */
  5 = 'BEFORE THE LIST'
/* I94CIT & I94RES - note = one = two */
  101 = 'NORLAND'
  101 = 'NORLAND'\r
  007\t=\t ' CÔTE D'OR ' 
  7 = 'SEVEN'
  200 = 'OLD NAME'
  200 = 'NEW NAME {LONG_TEXT}'
  0 = 'No Country Code (0)'
  300 = 'EAST INVALID: gone'
  301 = 'Collapsed (should not show)'
  X1 = 'LETTERS'
  NaN = 'NOT A NUMBER'
  = ''
  302 = 'LAST' ; 303 = 'AFTER THE END' /* I94PORT */ 'FFF' = 'FIR, CA'
  'AAA' = 'ALDER, CA   '
  'AA2' = 'Alder, CA'
  'BBB' = 'BIRCH, NY, EXTRA'
  'BBB' = 'BEECH, NY'
  '007' = 'ÉCLAIR, NY'
  'A/B:%' = ', CA'
  '' = 'NOWHERE,'
  'XXX' = 'NOT REPORTED'
;
/* I94MODE */
  1 = 'Air'
  2 = 'Sea'
  9 = 'Not = reported'
;
/* I94ADDR */
  'CA'='CALIFORNIA'
  'NY'='NEW YORK'
  'NY'='N. YORK'
  'WY'='WYOMING'
  '99'='All Other Codes' ;
/* I94MODE again */
  3 = 'Land' ;
/* I94VISA
  1 = Business
  2 = Pleasure"""

REVISED_CODE_LIST = (
    CODE_LIST.replace("'NOT REPORTED'", "'YEW, NY'")
    .replace("  'AA2' = 'Alder, CA'\n", "")
    .replace("  200 = 'OLD NAME'\n", "")
    .replace("101 = 'NORLAND'", "101  =  'NORTHLAND'")
    .replace("300 =", "0300 =")
    .replace("Not = reported", "Not reported")
)

_DAYS = [day_count(2016, 1, 1) + day for day in range(366)]
_EDGE_CASE_DAYS = [
    0.0,
    -0.0,
    0.5,
    -1.5,
    nan,
    inf,
    -inf,
    1e300,
    20545.25,
    -715500.0,
    -715510.0,
    2936549.5,
    2936550.0,
]
_EDGE_CASE_FILING_DAYS = ["20160230", "00000101", "2016123", "20161230\n", ""]
_EDGE_CASE_NUMBERS = [nan, inf, -0.0, 0.0, 1.5, -3.0, 3e9]
_CITY_NAMES = (
    ["Alder", "Birch", "Beech", "Éclair", "Fir", "Oak"],
    ["ALDER", "Alder ", "éCLAIR", "", "#1", LONG_TEXT],
)

RECORD_POOLS: ValuePools = {
    "cicid": ([*range(1, 400), *[77] * 200], [-5, 0, 2**53]),
    "i94yr": ([2016.0], [2016.5, nan]),
    "i94mon": ([6.0, 7.0], [6.9, 3e9]),
    "i94cit": ([101.0, 200.0], _EDGE_CASE_NUMBERS),
    "i94res": (
        [101.0, 101.0, 7.0, 200.0, 300.0, 301.0, 302.0],
        [*_EDGE_CASE_NUMBERS, 303.0, 5.0],
    ),
    "i94port": (
        ["AAA", "AAA", "AA2", "BBB", "007"],
        ["aaa", " AAA", "", "XXX", "A/B:%"],
    ),
    "arrdate": (_DAYS[::9] + _DAYS[-40:], _EDGE_CASE_DAYS),
    "i94mode": ([1.0, 2.0], [*_EDGE_CASE_NUMBERS, 3.0, 9.0]),
    "i94addr": (["CA", "NY"], ["ca", "NY\t", "", "99"]),
    "depdate": (_DAYS + [None] * 150, _EDGE_CASE_DAYS),
    "i94bir": (
        [0.0, 9.9, 30.0, 31.0, 95.0, 140.0],
        [*_EDGE_CASE_NUMBERS, -0.5, 2147483647.5, -2147483648.0],
    ),
    "i94visa": ([1.0, 2.0], _EDGE_CASE_NUMBERS),
    "dtadfile": (
        ["20160401", "20160701", "20161230", "20170301"],
        _EDGE_CASE_FILING_DAYS,
    ),
    "visapost": ([None], ["MEX", ""]),
    "occup": ([None], ["STU", LONG_TEXT, 'a "b",\nc\\', "😀"]),
    "biryear": ([1985.0, 1986.0], [1899.9, 1900.0, 1980.7, 2016.0, 2016.5, nan]),
    "dtaddto": (
        ["06302016", "12312016", "01012017", "D/S"],
        ["02302016", "01010000", "d/s", "٠١٠١٢٠١٦", "1012016"],
    ),
    "gender": (["M", "F"], ["m", "", " ", "X"]),
    "insnum": ([None], ["", "4242", *map(str, range(20))]),
    "airline": (["AA", "BA", "aa"], ["", " ", "😀", "￮"]),
    "admnum": ([*range(1, 1200), *[4242] * 600], [0, -1]),
    "fltno": (["00123", "123", "45", "ROAD"], ["000", "", " 045"]),
    "visatype": (["B1", "B2", "WT"], [""]),
}

CITY_POOLS: ValuePools = {
    "city": _CITY_NAMES,
    "state": (["California"], ["New; York"]),
    "median_age": ([35.5], [nan, -0.0]),
    "male_population": ([40, 400, 900], [0, 2**31 - 1]),
    "female_population": ([60, 600], [-1, 2**31 - 1]),
    "total_population": (range(100, 1000), [0]),
    "number_of_veterans": ([5], []),
    "foreign_born": (range(90), []),
    "average_household_size": ([2.5], [nan]),
    "state_code": (["CA", "NY"], ["ca", ""]),
    "race": (["Asian", "White", "Other"], ["", "white"]),
    "count": ([10, 30], [0]),
}

AIRPORT_POOLS: ValuePools = {
    "ident": ([f"K{number}" for number in range(150)], ["", "k1", "#1"]),
    "type": (["large_airport", "heliport", "closed"], ["LARGE_AIRPORT"]),
    "name": (["Field"], ["North; South", LONG_TEXT, " padded "]),
    "elevation_ft": ([12.0], [nan, -3.5]),
    "continent": (["NA", "EU"], [""]),
    "country_code": (["US", "US", "NA"], ["us"]),
    "iso_region": (["US-CA", "US-NY"], ["US", "US-", "-", "", "US- CA -X"]),
    "municipality": _CITY_NAMES,
    "gps_code": ([None], ["G"]),
    "iata_code": ([None, "AAA", "BBB"], ["", "aaa"]),
    "local_code": ([None], ["L"]),
    "coordinates": (
        [
            f"{y}, {x}"
            for y in ("89.51", "34.13", "35.9", "-0.37")
            for x in ("179.83", "-179.4", "+10", "11.27")
        ],
        [
            "",
            "34.13",
            "34.13,",
            ",10",
            "34.13,\t10, 7",
            "1e1, 10",
            "north, west",
            "91, 10",
            "35., 10",
        ],
    ),
}


def write(folder: Path, rows: int = 900, seed: int = 1) -> str:
    """Write all seven tables, with roughly ``rows`` I-94 records, and return the directory path."""
    rng = Random(seed)
    tables = {
        "i94_records": (schemas.RECORDS, _generate_rows(rng, RECORD_POOLS, rows)),
        "label_lines": (schemas.LABEL_LINES, enumerate(CODE_LIST.split("\n"), 1)),
        "revised_label_lines": (
            schemas.LABEL_LINES,
            enumerate(REVISED_CODE_LIST.split("\n"), 1),
        ),
        "city_demographics": (
            schemas.CITIES,
            _generate_rows(rng, CITY_POOLS, rows // 10),
        ),
        "airport_codes": (
            schemas.AIRPORTS,
            _generate_rows(rng, AIRPORT_POOLS, rows // 5),
        ),
        "demographic_file_lines": (
            schemas.FILE_LINES,
            _generate_file_lines(rng, CITY_POOLS, rows // 15),
        ),
        "airport_file_lines": (
            schemas.FILE_LINES,
            _generate_file_lines(rng, AIRPORT_POOLS, rows // 15),
        ),
    }
    for name, (schema, table_rows) in tables.items():
        row_dicts = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        rng.shuffle(row_dicts)
        pq.write_table(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_rows(rng: Random, pools: ValuePools, count: int) -> Iterator[list]:
    """Yield rows with about 10% dirty values, plus exact duplicates, single-column variants and all-null rows."""
    for row_index in range(count):
        row = [
            rng.choice([*dirty, None] if rng.random() < 0.1 else typical)
            for typical, dirty in pools.values()
        ]
        yield row
        if row_index % 10 == 0:
            yield row
        if row_index % 7 == 0:
            column_index, (typical, dirty) = rng.choice(list(enumerate(pools.values())))
            yield [
                *row[:column_index],
                rng.choice([typical[0], *dirty, None]),
                *row[column_index + 1 :],
            ]
        if row_index % 50 == 0:
            yield [None] * len(row)


def _generate_file_lines(
    rng: Random, pools: ValuePools, count: int
) -> Iterator[tuple[str, int, str]]:
    for file_name in ("2017-01.csv", "2017-02.csv", "2017-10.csv"):
        lines = [
            ";".join(pools),
            *(_generate_line(rng, row) for row in _generate_rows(rng, pools, count)),
        ]
        yield from (
            (file_name, line_number, line) for line_number, line in enumerate(lines, 1)
        )


def _generate_line(rng: Random, row: list) -> str:
    raw_fields = ["" if value is None or value is nan else str(value) for value in row]
    fields = [
        f'"{text}"' if ";" in text or rng.random() < 0.02 else text
        for text in raw_fields
    ]
    if rng.random() < 0.15:
        fields[3] = rng.choice(
            ["n/a", "1,250", "12.5", "99999999999", "+7", "1d", "0x10"]
        )
    line = ";".join(fields)
    malformed = [
        "",
        "   ",
        ";".join(fields[:5]),
        f"{line};surplus",
        f"{line};",
        ",".join(raw_fields).replace(";", ""),
    ]
    return rng.choice(malformed) if rng.random() < 0.2 else line
