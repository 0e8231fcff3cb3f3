"""Explicit schemas for the warehouse tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIME = TimestampType()

# Wide enough for an exact sum of up to 1e14 values below 1e9.
AMOUNT = DecimalType(38, 15)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Bronze: one row per loaded record, with numeric columns cast and strings unchanged.
RAW_LISTINGS = _build_schema(
    listing_id=_LONG,
    property_type=_TEXT,
    country=_TEXT,
    city=_TEXT,
    neighborhood=_TEXT,
    surface_m2=_DOUBLE,
    num_rooms=_DOUBLE,
    num_bathrooms=_INT,
    floor=_INT,
    year_built=_INT,
    price=_TEXT,
    listing_date=_TEXT,
    condition=_TEXT,
    heating_type=_TEXT,
    parking=_TEXT,
    energy_rating=_TEXT,
    load_timestamp=_TIME,
)

# The 16 fields of a delivered line, in file order, and the 15 of them that describe the listing.
DELIVERED_FIELDS = tuple(
    name for name in RAW_LISTINGS.names if name != "load_timestamp"
)
LISTING_FIELDS = tuple(name for name in DELIVERED_FIELDS if name != "listing_id")

# A delivered line as strings. corrupt_line holds the whole line if its field count is wrong.
DELIVERED_LINE = _build_schema(
    **dict.fromkeys(DELIVERED_FIELDS, _TEXT), corrupt_line=_TEXT
)

# Bronze as delivered: every line with its source file name and load timestamp.
DELIVERED_LISTINGS = StructType(
    [*DELIVERED_LINE, *_build_schema(file_name=_TEXT, load_timestamp=_TIME)]
)

# Deliveries that arrive as a table of lines instead of files.
LISTING_FILES = _build_schema(
    file_name=_TEXT, line_no=_LONG, line=_TEXT, received_at=_TIME
)

# Silver: one cleaned row per listing. Counts and years are doubles to hold imputed medians.
SILVER = _build_schema(
    listing_id=_LONG,
    property_type=_TEXT,
    country=_TEXT,
    city=_TEXT,
    neighborhood=_TEXT,
    surface_m2=_DOUBLE,
    num_rooms=_DOUBLE,
    num_bathrooms=_DOUBLE,
    floor=_DOUBLE,
    year_built=_DOUBLE,
    price=_DOUBLE,
    listing_date=_DATE,
    condition=_TEXT,
    heating_type=_TEXT,
    parking=_TEXT,
    energy_rating=_TEXT,
    property_age=_DOUBLE,
    price_per_m2=_DOUBLE,
)

# Gold: three dimensions and the fact table that references them.
DIM_LOCATION = _build_schema(
    location_key=_LONG, country=_TEXT, city=_TEXT, neighborhood=_TEXT
)

DIM_PROPERTY = _build_schema(
    property_key=_LONG,
    property_type=_TEXT,
    condition=_TEXT,
    heating_type=_TEXT,
    parking=_TEXT,
    energy_rating=_TEXT,
)

DIM_DATE = _build_schema(
    date_key=_LONG, listing_date=_DATE, year=_INT, month=_INT, day=_INT, quarter=_INT
)

FACT_LISTING = _build_schema(
    listing_id=_LONG,
    date_key=_LONG,
    location_key=_LONG,
    property_key=_LONG,
    surface_m2=_DOUBLE,
    num_rooms=_DOUBLE,
    num_bathrooms=_DOUBLE,
    floor=_DOUBLE,
    year_built=_DOUBLE,
    property_age=_DOUBLE,
    price=_DOUBLE,
    price_per_m2=_DOUBLE,
    listing_date=_DATE,
)

# Tables maintained by the streaming jobs.
CITY_PRICE_TOTALS = _build_schema(
    city=_TEXT, magnitude=_INT, listings=_LONG, priced=_LONG, amount=AMOUNT
)

LOAD_DEFECTS = _build_schema(
    load_day=_DATE,
    row_count=_LONG,
    missing_id=_LONG,
    bad_surface=_LONG,
    bad_price=_LONG,
    bad_date=_LONG,
)

PRICE_ALERTS = _build_schema(
    listing_id=_LONG,
    load_timestamp=_TIME,
    city=_TEXT,
    price_per_m2=_DOUBLE,
    baseline=_DOUBLE,
    direction=_TEXT,
)
