"""Column-level functions: parsing, cleaning and labelling of listing fields."""

from motorlot.functions.text import (
    capitalize_first,
    class_key,
    clean_class,
    digits_to_int,
    fingerprint,
    fuel_alias,
    listing_id,
    normalize_body,
    price_token,
    standardize_class,
    strip_ws,
    title_case_runs,
    title_year,
    transmission_flag,
    transmission_label,
    vehicle_age,
)

__all__ = [
    "capitalize_first",
    "class_key",
    "clean_class",
    "digits_to_int",
    "fingerprint",
    "fuel_alias",
    "listing_id",
    "normalize_body",
    "price_token",
    "standardize_class",
    "strip_ws",
    "title_case_runs",
    "title_year",
    "transmission_flag",
    "transmission_label",
    "vehicle_age",
]
