"""Schema definitions for the inputs and the stored fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)
from pyspark.sql.types import DataType, StructField, StructType

TEXT = StringType()
BINARY = BinaryType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns, in order."""
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to their declared types; values that fail to cast become null.

    Columns that already have the right type are not aliased. Each alias doubles the constraints that
    Spark's optimizer derives from a filter on all columns, and twenty aliases exhaust its memory.
    """
    actual = {(field.name, field.dataType) for field in df.schema}
    expected = [(field.name, field.dataType) for field in schema]
    return df.select(
        *(
            name if (name, dtype) in actual else df[name].try_cast(dtype).alias(name)
            for name, dtype in expected
        )
    )


RECORDS = build_schema(
    cicid=BIGINT,
    i94yr=DOUBLE,
    i94mon=DOUBLE,
    i94cit=DOUBLE,
    i94res=DOUBLE,
    i94port=TEXT,
    arrdate=DOUBLE,
    i94mode=DOUBLE,
    i94addr=TEXT,
    depdate=DOUBLE,
    i94bir=DOUBLE,
    i94visa=DOUBLE,
    dtadfile=TEXT,
    visapost=TEXT,
    occup=TEXT,
    biryear=DOUBLE,
    dtaddto=TEXT,
    gender=TEXT,
    insnum=TEXT,
    airline=TEXT,
    admnum=BIGINT,
    fltno=TEXT,
    visatype=TEXT,
)

_STAGED_TYPE_OVERRIDES = {"arrdate": DATE, "depdate": DATE, "biryear": INT}
STAGED_RECORDS = build_schema(
    **{
        field.name: _STAGED_TYPE_OVERRIDES.get(field.name, field.dataType)
        for field in RECORDS
    }
)

CITIES = build_schema(
    city=TEXT,
    state=TEXT,
    median_age=DOUBLE,
    male_population=INT,
    female_population=INT,
    total_population=INT,
    number_of_veterans=INT,
    foreign_born=INT,
    average_household_size=DOUBLE,
    state_code=TEXT,
    race=TEXT,
    count=INT,
)

AIRPORTS = build_schema(
    ident=TEXT,
    type=TEXT,
    name=TEXT,
    elevation_ft=DOUBLE,
    continent=TEXT,
    country_code=TEXT,
    iso_region=TEXT,
    municipality=TEXT,
    gps_code=TEXT,
    iata_code=TEXT,
    local_code=TEXT,
    coordinates=TEXT,
)

AIRPORT_DIMENSION = build_schema(
    StructType(
        [field for field in AIRPORTS if field.name not in ("iso_region", "coordinates")]
    ),
    state_code=TEXT,
    latitude=TEXT,
    longitude=TEXT,
)

CITY_DIMENSION = build_schema(
    port_code=TEXT,
    city_name=TEXT,
    state_code=TEXT,
    male_population=BIGINT,
    female_population=BIGINT,
    total_population=BIGINT,
    number_of_veterans=BIGINT,
    num_foreign_born=BIGINT,
)

LABEL_LINES = build_schema(line_no=BIGINT, line=TEXT)

FILE_LINES = build_schema(file_name=TEXT, line_no=BIGINT, line=TEXT)

BINARY_FILES = build_schema(file_name=TEXT, content=BINARY)

FACT = build_schema(
    cicid=BIGINT,
    entry_year=INT,
    entry_month=INT,
    origin_country_code=TEXT,
    port_code=TEXT,
    arrival_date=DATE,
    travel_mode_code=TEXT,
    us_state_code=TEXT,
    departure_date=DATE,
    age=INT,
    visa_type_code=TEXT,
    occupation=TEXT,
    gender=TEXT,
    birth_year=INT,
    entry_date=TEXT,
    airline=TEXT,
    admission_number=BIGINT,
    flight_number=TEXT,
    visa_type=TEXT,
)

FACT_PARTITIONS = ("entry_year", "entry_month", "port_code")
