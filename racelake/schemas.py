"""Schemas and column orders of the input feeds and the stored layers."""

from pyspark.sql import types as T

# The 13 fields of a results export, in file order, under their snake-case names.
FEED_FIELDS = [
    ("year_of_event", T.IntegerType()),
    ("event_dates", T.StringType()),
    ("event_name", T.StringType()),
    ("event_distance_length", T.StringType()),
    ("event_number_of_finishers", T.IntegerType()),
    ("athlete_performance", T.StringType()),
    ("athlete_club", T.StringType()),
    ("athlete_country", T.StringType()),
    ("athlete_year_of_birth", T.DoubleType()),
    ("athlete_gender", T.StringType()),
    ("athlete_age_category", T.StringType()),
    ("athlete_average_speed", T.StringType()),
    ("athlete_id", T.LongType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Landing columns added to every bronze row: the file it came in and when it landed.
LANDING_FIELDS = [
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS + LANDING_FIELDS]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Country-code lists: all text. The current list is Country, IOC, ISO, FIFA;
# the historical list keeps its own order Country, IOC, FIFA, ISO.
CURRENT_CODES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("Country", "IOC", "ISO", "FIFA")]
)
HISTORICAL_CODES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("Country", "IOC", "FIFA", "ISO")]
)
CODE_SYSTEMS = ("IOC", "ISO", "FIFA")

SILVER_COLUMNS = [
    "year_of_event",
    "event_number_of_finishers",
    "athlete_club",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_id",
    "distance_length_value",
    "distance_length_type",
    "performance_value",
    "performance_type",
    "name_of_event",
    "start_date",
    "end_date",
    "athlete_avg_speed",
    "event_country",
    "athlete_country_name",
    "date_id",
    "event_id",
    "result_id",
]

FACT_COLUMNS = [
    "result_id",
    "event_id",
    "date_id",
    "athlete_id",
    "performance_value",
    "performance_type",
    "athlete_average_speed",
    "age_category",
    "athlete_club",
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(name, data_type, True)
        for name, data_type in [
            ("year_of_event", T.IntegerType()),
            ("event_number_of_finishers", T.IntegerType()),
            ("athlete_club", T.StringType()),
            ("athlete_year_of_birth", T.DoubleType()),
            ("athlete_gender", T.StringType()),
            ("athlete_age_category", T.StringType()),
            ("athlete_id", T.LongType()),
            ("distance_length_value", T.DoubleType()),
            ("distance_length_type", T.StringType()),
            ("performance_value", T.DoubleType()),
            ("performance_type", T.StringType()),
            ("name_of_event", T.StringType()),
            ("start_date", T.DateType()),
            ("end_date", T.DateType()),
            ("athlete_avg_speed", T.DoubleType()),
            ("event_country", T.StringType()),
            ("athlete_country_name", T.StringType()),
            ("date_id", T.LongType()),
            ("event_id", T.LongType()),
            ("result_id", T.LongType()),
        ]
    ]
)
