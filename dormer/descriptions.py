"""Descriptions of the published tables and columns, as shown in SQL clients."""

TABLE_DESCRIPTIONS = {
    "delivered_listings": "Every delivered line as text, with the file that it came from.",
    "raw_listings": "Every loaded record, with its numbers typed and its text untouched.",
    "silver_listings": "One cleaned row per listing, with gaps and implausible values filled.",
    "dim_property": "Each combination of type, condition, heating, parking and energy class.",
    "dim_location": "Each combination of country, city and neighborhood.",
    "dim_date": "Each day on which a listing was published, with its calendar parts.",
    "fact_listing": "One row per listing: its measures and the keys of its three dimensions.",
    "slicer_summary": "The headline figures for every setting of the dashboard's three filters.",
    "test_results": "The outcome of each declared test on the silver table.",
    "gold_checks": "The figures behind the checks of gold's keys, dimensions and row count.",
}

# A cleaned column has the same meaning in every table that contains it.
_COLUMN_DESCRIPTIONS = {
    "listing_id": "The number that the source gave the advert.",
    "property_type": "The kind of dwelling in lower case, such as apartment or villa.",
    "country": "The country as stated, else that of the city, else Unknown.",
    "city": "The name of the city, without surrounding spaces.",
    "neighborhood": "The district in lower case, else the city's most frequent, else unknown.",
    "surface_m2": "The living area in square metres; the type's mean if missing or implausible.",
    "num_rooms": "The number of rooms; the type's median if missing or too high.",
    "num_bathrooms": "The number of bathrooms; the overall median if missing.",
    "floor": "The storey, with 0 for the ground floor; the type's median if missing.",
    "year_built": "The year of construction; the overall median if missing.",
    "price": "The asking price in euros; the overall mean if unreadable or unrealistically low.",
    "listing_date": "The day on which the advert was published; one fixed day if unreadable.",
    "condition": "The state of repair as stated, else as the energy class suggests.",
    "heating_type": "The kind of heating in lower case; the type's most frequent if missing.",
    "parking": "YES or NO; the usual answer for the type and size if unclear.",
    "energy_rating": "The energy class from A to G; that of similar dwellings if missing.",
    "property_age": "The years from construction to the year in which the table was built.",
    "price_per_m2": "The price divided by the surface, to the cent; null unless both are positive.",
    "date_key": "The surrogate key of the day of publication in dim_date.",
    "location_key": "The surrogate key of the place in dim_location.",
    "property_key": "The surrogate key of the dwelling's traits in dim_property.",
    "year": "The calendar year of the listing date.",
    "month": "The month of the listing date, from 1 to 12.",
    "day": "The day of the month of the listing date, from 1 to 31.",
    "quarter": "The calendar quarter of the listing date, from 1 to 4.",
}

_CLEANED_TABLES = (
    "silver_listings",
    "dim_property",
    "dim_location",
    "dim_date",
    "fact_listing",
)


def describe_column(table: str, column: str) -> str | None:
    """Return the description of a silver or star schema column, or None for any other column."""
    return _COLUMN_DESCRIPTIONS.get(column) if table in _CLEANED_TABLES else None
