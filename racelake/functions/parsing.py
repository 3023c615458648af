"""Column expressions that turn the feed's free-text fields into typed values.

Every function takes column names or Columns and returns a Column, so the same
expressions serve batch and streaming plans and stay inside whole-stage codegen.
All of them are total: dirty text gives NULL or '' and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres in one statute mile.
MILE_KM = 1.609344

# Decimal places kept for race sizes, clock times in hours and average speeds.
SIZE_DECIMALS = 2
HOURS_DECIMALS = 5
SPEED_DECIMALS = 3

# Leading letters of an age category that agree with each gender code.
CONSISTENT_PREFIXES = {
    "M": ("M", "MU"),
    "F": ("F", "FU", "W", "WU"),
}
GENDER_LABELS = {"M": "Male", "F": "Female"}

_DIGIT_RUN_AT_START = r"^([0-9]+)"
_LETTER_RUN = r"([A-Za-z]+)"
_NUMBER_CHARS_RUN = r"([0-9,.;:]+)"
_ALL_DIGITS = r"^[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- race size


def race_size_digits(size: str | Column) -> Column:
    """The leading run of ASCII digits of a size label; '' when it has none."""
    return F.regexp_extract(col(size), _DIGIT_RUN_AT_START, 1)


def race_size_unit_raw(size: str | Column) -> Column:
    """The first run of ASCII letters anywhere in a size label; '' when none."""
    return F.regexp_extract(col(size), _LETTER_RUN, 1)


def race_size_value(size: str | Column) -> Column:
    """Numeric race size: leading digits (fractions are lost), miles turned into km,
    rounded to 2 places. NULL when the label does not start with a digit."""
    digits = race_size_digits(size)
    number = F.when(digits != "", digits.try_cast("double"))
    in_km = F.when(race_size_unit_raw(size) == "mi", number * F.lit(MILE_KM)).otherwise(number)
    return F.round(in_km, SIZE_DECIMALS)


def race_size_unit(size: str | Column) -> Column:
    """Unit of a race size: the first letter run, with 'mi' reported as 'km'."""
    unit = race_size_unit_raw(size)
    return F.when(unit == "mi", F.lit("km")).otherwise(unit)


# -------------------------------------------------------------- performance


def performance_token(perf: str | Column) -> Column:
    """First run of digits and , . ; : in a performance text."""
    return F.regexp_extract(col(perf), _NUMBER_CHARS_RUN, 1)


def performance_unit(perf: str | Column) -> Column:
    """First run of ASCII letters in a performance text; '' when none."""
    return F.regexp_extract(col(perf), _LETTER_RUN, 1)


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(_ALL_DIGITS), text.try_cast("double"))


def clock_to_hours(token: Column) -> Column:
    """A clock token 'a:b:c' (or 'a:b', whose last field doubles as seconds) in hours,
    rounded to 5 places. NULL when a part is not a whole number."""
    hours = F.substring_index(token, ":", 1)
    minutes = F.regexp_extract(token, r"^[^:]*:([^:]*)", 1)
    seconds = F.substring_index(token, ":", -1)

    # Usual clocks: digit-only parts short enough for exact integer arithmetic.
    # Hours rounded half up to 5 places are floor((seconds * 10^5 + 1800) / 3600)
    # hundred-thousandths. The digit check comes before the cast, so the cast never
    # meets text it cannot read (a failed cast is far slower than the check).
    def short_whole(part: Column, max_digits: int) -> Column:
        return F.when(part.rlike(f"^[0-9]{{1,{max_digits}}}\\z"), part.cast("bigint"))

    h, m, s = short_whole(hours, 9), short_whole(minutes, 11), short_whole(seconds, 11)
    scaled = (h * 3600 + m * 60 + s) * 10**HOURS_DECIMALS + 1800
    exact = F.call_function("div", scaled, F.lit(3600)) / float(10**HOURS_DECIMALS)

    # Otherwise (exact is NULL): each part read as a number in doubles, which is NULL
    # unless every part is digits; only then are longer digit runs handled here.
    total = _whole_number(hours) * 3600 + _whole_number(minutes) * 60 + _whole_number(seconds)
    return F.coalesce(exact, F.round(total / 3600, HOURS_DECIMALS))


def performance_value(perf: str | Column) -> Column:
    """Numeric performance: a clock time in decimal hours, otherwise the token as a
    decimal number (a distance). NULL for decimal commas and unreadable tokens."""
    token = performance_token(perf)
    return F.when(token.contains(":"), clock_to_hours(token)).otherwise(
        F.when(token != "", token.try_cast("double"))
    )


# ------------------------------------------------------------- event label


def event_name_part(label: str | Column) -> Column:
    """Race name: the longest prefix ending in an ASCII letter that is followed by
    optional white space and '('; '' when there is none."""
    return F.regexp_extract(col(label), r"(?s)^(.*[A-Za-z])\s*\(", 1)


def event_code_part(label: str | Column) -> Column:
    """Host country code: letters of the first parenthesised all-letter group; ''
    when there is none. Case is kept."""
    return F.regexp_extract(col(label), r"\(([A-Za-z]+)\)", 1)


# -------------------------------------------------------------- date range


def _dashed_day(text: Column) -> Column:
    """A 10-character text with a dash ('dd-MM-yyyy'), read with its dashes as dots."""
    return (F.length(text) == 10) & text.contains("-")


def _strict_date(text: Column) -> Column:
    """The text as a date if it is exactly dd.MM.yyyy and a real day, else NULL."""
    exact = F.regexp_extract(text, r"^([0-9]{2}\.[0-9]{2}\.[0-9]{4})\z", 1)
    return F.when(exact != "", F.try_to_date(exact, "dd.MM.yyyy"))


def start_date_text(dates: str | Column) -> Column:
    """Text of a range's first day: 'dd.-dd.MM.yyyy' takes the end's month and year,
    'dd.MM.-dd.MM.yyyy' the end's year, any other range its part before the first
    dash, and a single day its first 10 characters. A dashed 10-character day
    ('dd-MM-yyyy') has its dashes read as dots and so no range dash left."""
    t = col(dates)
    return (
        F.when(_dashed_day(t), F.replace(t, F.lit("-"), F.lit(".")))
        .when(t.rlike(r"^[0-9]{2}\.-[0-9]{2}\."), F.concat(F.substring(t, 1, 3), F.substring(t, 8, 8)))
        .when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\.-"), F.concat(F.substring(t, 1, 6), F.substring(t, -4, 4)))
        .when(t.contains("-"), F.substring_index(t, "-", 1))
        .otherwise(F.substring(t, 1, 10))
    )


def end_date_text(dates: str | Column) -> Column:
    """Text of a range's last day: the first run of digits and , . ; : right after a
    dash, or the whole text when there is no range dash."""
    t = col(dates)
    return (
        F.when(_dashed_day(t), F.replace(t, F.lit("-"), F.lit(".")))
        .when(t.contains("-"), F.regexp_extract(t, r"-([0-9,.;:]+)", 1))
        .otherwise(t)
    )


def start_date(dates: str | Column) -> Column:
    """First day of a race date text, read strictly as dd.MM.yyyy."""
    return _strict_date(start_date_text(dates))


def end_date(dates: str | Column) -> Column:
    """Last day of a race date text, read strictly as dd.MM.yyyy."""
    return _strict_date(end_date_text(dates))


# ------------------------------------------------------------ athlete rules


def age_at_race(year: str | Column, birth_year: str | Column) -> Column:
    """Race year minus birth year, truncated toward zero to an int."""
    return (col(year) - col(birth_year)).try_cast("int")


def category_prefix(category: str | Column) -> Column:
    """Leading ASCII letters of an age category ('' when none)."""
    return F.regexp_extract(col(category), r"^([A-Za-z]+)", 1)


def is_consistent_gender(gender: str | Column, category: str | Column) -> Column:
    """True when the category's leading letters belong to the gender (case matters);
    false otherwise, NULLs included."""
    prefix = category_prefix(category)
    g = col(gender)
    test = None
    for code, prefixes in CONSISTENT_PREFIXES.items():
        part = (g == code) & prefix.isin(*prefixes)
        test = part if test is None else (test | part)
    return F.coalesce(test, F.lit(False))


def gender_label(gender: str | Column) -> Column:
    """'Male' for code M; every other value, NULL included, reads 'Female'.
    Meant for rows already checked by is_consistent_gender."""
    return F.when(col(gender) == "M", F.lit(GENDER_LABELS["M"])).otherwise(F.lit(GENDER_LABELS["F"]))


def average_speed(size_value: str | Column, size_unit: str | Column, perf_value: str | Column) -> Column:
    """Average speed in km/h: size / hours for distance races, distance / hours for timed
    races; NULL for any other unit. The quotient is a double's, rounded to 3 places as it
    prints, halves away from zero."""
    s, u, p = col(size_value), col(size_unit), col(perf_value)
    quotient = F.when(u == "km", F.try_divide(s, p)).when(u == "h", F.try_divide(p, s))
    return F.round(quotient, SPEED_DECIMALS)


def year_in_date_text(dates: str | Column) -> Column:
    """Characters 7-10 of a date text as a number, when they are a signed or unsigned
    digit run once surrounding spaces are removed; NULL otherwise."""
    d = col(dates)
    chars = F.trim(F.substring(d, 7, 4))
    return F.when((F.length(d) >= 10) & chars.rlike(r"^[+-]?[0-9]+\z"), chars.try_cast("int"))
