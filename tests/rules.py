"""Plain-Python statements of the parsing and validation rules, used as the brute-force
side of the tests. Written from the rules' wording, one value at a time."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

ASCII_DIGITS = re.compile(r"[0-9]+")
ASCII_LETTERS = re.compile(r"[A-Za-z]+")


def half_up(x, places: int):
    if x is None:
        return None
    d = Decimal(repr(x)) if isinstance(x, float) else Decimal(x.numerator) / Decimal(x.denominator) if isinstance(x, Fraction) else Decimal(x)
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def race_size(text):
    if text is None:
        return None
    m = re.match(r"[0-9]+", text)
    if not m:
        return None
    value = float(m.group())
    u = ASCII_LETTERS.search(text)
    unit = u.group() if u else ""
    if unit == "mi":
        value, unit = value * 1.609344, "km"
    return half_up(value, 2), unit


def performance(text):
    if text is None:
        return None
    t = re.search(r"[0-9,.;:]+", text)
    token = t.group() if t else ""
    u = ASCII_LETTERS.search(text)
    unit = u.group() if u else ""
    if ":" in token:
        parts = token.split(":")
        a, b, c = parts[0], parts[1], parts[-1]
        if not all(re.fullmatch(r"[0-9]+", p) for p in (a, b, c)):
            return None
        value = half_up(Fraction(3600 * int(a) + 60 * int(b) + int(c), 3600), 5)
    else:
        try:
            value = float(token) if re.fullmatch(r"[0-9.]+", token) else None
        except ValueError:
            value = None
    if value is None:
        return None
    return value, unit


def event_label(text):
    m = re.match(r"(?s)(.*[A-Za-z])[ \t\n\x0b\f\r]*\(", text)
    name = m.group(1) if m else ""
    c = re.search(r"\(([A-Za-z]+)\)", text)
    return name, (c.group(1) if c else "")


def strict_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", text):
        return None
    d, m, y = int(text[0:2]), int(text[3:5]), int(text[6:10])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def date_range(t):
    u = t.replace("-", ".") if (len(t) == 10 and "-" in t) else t
    if re.match(r"[0-9]{2}\.-[0-9]{2}\.", u):
        start = u[0:3] + u[7:15]
    elif re.match(r"[0-9]{2}\.[0-9]{2}\.-", u):
        start = u[0:6] + u[-4:]
    elif "-" in u:
        start = u.split("-", 1)[0]
    else:
        start = u[0:10]
    if "-" in u:
        e = re.search(r"-([0-9,.;:]+)", u)
        end = e.group(1) if e else ""
    else:
        end = u
    return strict_date(start), strict_date(end)


def category_prefix(cat):
    m = re.match(r"[A-Za-z]+", cat)
    return m.group() if m else ""


def consistent(gender, cat):
    if gender is None or cat is None:
        return False
    p = category_prefix(cat)
    return (gender == "M" and p in ("M", "MU")) or (gender == "F" and p in ("F", "FU", "W", "WU"))


def speed(size_value, unit, perf_value):
    if unit == "km":
        return half_up(Fraction(Decimal(repr(size_value / perf_value))), 3)
    if unit == "h":
        return half_up(Fraction(Decimal(repr(perf_value / size_value))), 3)
    return None


def matching_units(size, perf):
    if size is None or perf is None:
        return False
    s, p = size.lower(), perf.lower()
    return ((s.endswith("km") or s.endswith("mi")) and p.endswith("h")) or (s.endswith("h") and p.endswith("km"))


def age(year, birth_year):
    if year is None or birth_year is None or birth_year != birth_year:
        return None
    return int(year - birth_year)


def split_csv_line(line: str) -> list[str]:
    """Split on commas outside double quotes, one character at a time."""
    fields, current, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            current.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(field: str):
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        field = field[1:-1].replace('""', '"')
    return field if field != "" else None


def parse_int(text, bits):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def parse_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def field_type(text):
    if text is None:
        return None
    if parse_int(text, 32) is not None:
        return 0
    if parse_int(text, 64) is not None:
        return 1
    if parse_double(text) is not None:
        return 2
    return 3
