"""Scalar column functions for listing fields.

All of them are built from Spark's JVM-side expressions so that they stay
inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim-text cleaning steps, applied in this order (case-sensitive): each pair
# is (text to find, replacement). Misspelt 'Automtic' occurs in real listings.
CLASS_REPLACEMENTS = [
    ("Automtic", ""),
    ("Automatic", ""),
    ("automatic", ""),
    ("A/T", ""),
    ("F/O", "full option"),
    ("f/o", "full option"),
    ("None", "basic"),
    ("M/T", ""),
    (" /", ""),
    ("Manual", ""),
    ("manual", ""),
]

# Cleaned trims that mean "no trim": they become 'standard'.
STANDARD_CLASSES = ["", "basic"]

# Whole-value body relabelling for rare spellings of the body facet.
BODY_RELABEL = {"Sedan": "sedan", "Minivan": "mini Vans", "sports car": "sports"}

MAX_INT = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, newlines included (``trim`` keeps them)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_year(title) -> Column:
    """Trailing digits of a title as an int; NULL if none or on overflow."""
    digits = F.regexp_extract(_col(title), r"([0-9]+)$", 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))


def listing_id(href) -> Column:
    """Digits after the link's last slash, NULL when there are none."""
    d = F.regexp_extract(_col(href), r"/([0-9]+)$", 1)
    return F.when(d == "", F.lit(None).cast("string")).otherwise(d)


def transmission_flag(tooltip) -> Column:
    """True only if the first tooltip is exactly 'Automatic'; false when absent."""
    return F.coalesce(_col(tooltip) == F.lit("Automatic"), F.lit(False))


def transmission_label(flag) -> Column:
    """'Automatic' for true, 'Manual' for false, NULL stays NULL."""
    c = _col(flag)
    return F.when(c, "Automatic").when(~c, "Manual")


def price_token(text) -> Column:
    """First white-space separated token of the price text, commas removed."""
    return F.regexp_replace(F.regexp_extract(_col(text), r"(\S+)", 1), ",", "")


def fingerprint(car_id, price) -> Column:
    """The change signature ``car_id-price``; NULL if either part is NULL."""
    return F.concat(_col(car_id), F.lit("-"), _col(price))


def digits_to_int(text) -> Column:
    """Keep only 0-9; no digit left gives 0, NULL stays NULL, overflow gives NULL."""
    d = F.regexp_replace(_col(text), r"[^0-9]", "")
    return F.when(d == "", F.lit(0)).otherwise(d.try_cast("int"))


def class_key(cls) -> Column:
    """Warehouse trim key text: NULL or '' reads as 'Basic', each 'None' -> 'Basic'."""
    c = _col(cls)
    return F.when(c.isNull() | (c == ""), F.lit("Basic")).otherwise(F.replace(c, F.lit("None"), F.lit("Basic")))


def clean_class(cls) -> Column:
    """Cleaned trim: the ordered replacements, then strip and lower-case."""
    out = _col(cls)
    for old, new in CLASS_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.lower(strip_ws(out))


def standardize_class(class_new) -> Column:
    """Whole values '' and 'basic' become 'standard'."""
    c = _col(class_new)
    return F.when(c.isin(*STANDARD_CLASSES), F.lit("standard")).otherwise(c)


def normalize_body(body) -> Column:
    """Whole-value relabelling of rare body spellings; other values unchanged."""
    c = _col(body)
    out = c
    for old, new in BODY_RELABEL.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


def vehicle_age(model_year, as_of: _dt.date) -> Column:
    """Age in years, counted so that a car of the current model year is 1."""
    return (F.lit(as_of.year + 1) - _col(model_year)).cast("int")


def fuel_alias(fuel) -> Column:
    """The form shows the fuel 'gas' as 'benzene'; other fuels unchanged."""
    c = _col(fuel)
    return F.when(c == "gas", F.lit("benzene")).otherwise(c)


def title_case_runs(text) -> Column:
    """Capitalise each maximal run of letters: 'x-trail 4x4' -> 'X-Trail 4X4'."""
    runs = F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(_col(text).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def capitalize_first(text) -> Column:
    """First character upper-case, the rest lower-case."""
    c = _col(text)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
