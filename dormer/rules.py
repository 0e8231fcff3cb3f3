"""Business rule constants for the warehouse: accepted values, thresholds and static mappings."""

from datetime import date

# Accepted values of the categorical silver columns.
PROPERTY_TYPES = ("apartment", "house", "villa", "studio", "duplex", "penthouse")
CONDITIONS = ("New", "Good", "Renovated", "Old")
PARKING_VALUES = ("YES", "NO", "UNKNOWN")
ENERGY_RATINGS = ("A", "B", "C", "D", "E", "F", "G")

# Lowercase aliases that sources use for each canonical property type.
PROPERTY_TYPE_ALIASES = {"apartment": ("apt",)}

# Plausible living area in square metres per property type (inclusive bounds).
SURFACE_RANGES = {
    "studio": (15, 60),
    "apartment": (30, 300),
    "duplex": (50, 350),
    "house": (60, 600),
    "villa": (80, 800),
    "penthouse": (80, 500),
}

# Maximum plausible number of rooms per property type.
ROOM_LIMITS = {
    "studio": 2,
    "apartment": 6,
    "duplex": 8,
    "house": 10,
    "villa": 12,
    "penthouse": 8,
}

# Source sentinel for an unknown surface, and the minimum surface included in the global mean.
UNKNOWN_SURFACE = 9999
MIN_COUNTED_SURFACE = 10

# Optional currency suffix on a price, and the minimum realistic price in euros.
PRICE_SUFFIX = " EUR"
MIN_PRICE = 1000

# Supported listing date formats, in the order they are tried.
DATE_FORMATS = ("YYYY-MM-DD", "DD/MM/YYYY", "DD.MM.YYYY", "DD-MM-YYYY")

# Normalized parking values and the lowercase raw values that map to them.
PARKING_ANSWERS = {"YES": ("yes", "1"), "NO": ("no", "0")}

# Source sentinel for a missing energy rating, in uppercase.
UNKNOWN_RATING = "UNKNOWN"

# Conditions and the energy ratings they are inferred from.
CONDITION_RATINGS = {
    "New": ("A", "B"),
    "Good": ("C",),
    "Renovated": ("D",),
    "Old": ("E", "F", "G"),
}

# Construction periods with their start year, and the fallback for earlier or unknown years.
YEAR_RANGES = {"2020+": 2020, "2010-2019": 2010, "2000-2009": 2000, "1990-1999": 1990}
EARLIEST_YEAR_RANGE = "before-1990"

# Size bands with their exclusive lower bound, and the fallback for smaller or unknown surfaces.
SURFACE_BANDS = {"large": 150, "medium-large": 100, "medium": 50}
SMALLEST_SURFACE_BAND = "small"

# Defaults used when no other fill value is available.
DEFAULT_COUNTRY = "Unknown"
DEFAULT_NEIGHBORHOOD = "unknown"
DEFAULT_DATE = date(2022, 1, 1)
DEFAULT_CONDITION = "Good"
DEFAULT_HEATING = "unknown"
DEFAULT_PARKING = "NO"

# Static lookup of major cities per country, independent of the data.
COUNTRY_CITIES = {
    "France": (
        "Paris",
        "Lyon",
        "Nice",
        "Marseille",
        "Bordeaux",
        "Toulouse",
        "Nantes",
        "Strasbourg",
        "Montpellier",
        "Rennes",
    ),
    "Germany": (
        "Berlin",
        "Munich",
        "Hamburg",
        "Frankfurt",
        "Cologne",
        "Stuttgart",
        "Düsseldorf",
        "Leipzig",
        "Dresden",
        "Nuremberg",
    ),
    "Netherlands": (
        "Amsterdam",
        "Rotterdam",
        "Utrecht",
        "The Hague",
        "Eindhoven",
        "Groningen",
    ),
    "Switzerland": ("Zurich", "Geneva", "Bern", "Lausanne", "Lucerne", "Basel"),
    "Spain": (
        "Madrid",
        "Barcelona",
        "Valencia",
        "Seville",
        "Bilbao",
        "Malaga",
        "Zaragoza",
        "Palma",
        "Alicante",
    ),
    "Italy": (
        "Rome",
        "Milan",
        "Naples",
        "Turin",
        "Florence",
        "Bologna",
        "Venice",
        "Genoa",
        "Palermo",
    ),
    "Portugal": ("Lisbon", "Porto", "Coimbra", "Braga", "Setúbal", "Faro", "Funchal"),
    "Belgium": ("Brussels", "Antwerp", "Ghent", "Bruges", "Liège", "Namur"),
    "Austria": ("Vienna", "Salzburg", "Graz", "Innsbruck", "Linz"),
}
