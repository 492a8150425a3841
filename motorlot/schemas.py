"""Schemas of the landed files and the warehouse's three layers."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "array<double>": T.ArrayType(T.DoubleType()),
}


def struct(ddl: str) -> T.StructType:
    """A StructType from ``"name type, ..."`` with simple types; needs no running session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)

RAW_LISTING_DDL = (
    "indx int, car_id string, title string, model_year int, ad_date date, transmission boolean, "
    "price string, fingerprint string, fuel string, brand string, model string, color string, "
    "class string, km string, city string"
)
RAW_BODY_DDL = "id int, brand string, model string, body string"
BODY_DIM_DDL = "brand string, model string, body string"
CLASS_DIM_DDL = "class_id int, class string, brand string, model string"
FACT_DDL = (
    "car_id string, class_id int, model_year smallint, ad_date date, transmission boolean, price int, "
    "fingerprint string, km int, color string, fuel string, city string"
)

RAW_LISTING = struct(RAW_LISTING_DDL)
RAW_BODY = struct(RAW_BODY_DDL)
BODY_DIM = struct(BODY_DIM_DDL)
CLASS_DIM = struct(CLASS_DIM_DDL)
FACT = struct(FACT_DDL)

FACT_COLUMNS = [f.name for f in FACT.fields]
RAW_LISTING_COLUMNS = [f.name for f in RAW_LISTING.fields]
# Columns of a staged listing: the fact without its class key.
STAGED_COLUMNS = [c for c in FACT_COLUMNS if c != "class_id"]

# Header of a landed listing file: an unnamed index column, then the raw
# columns with two of them named as the crawler names them (id, year).
LISTING_CSV_HEADER = ["", "id", "title", "year"] + RAW_LISTING_COLUMNS[4:]
# Landed body file: index, then the observation's listing id and its tags.
BODY_CSV_HEADER = ["", "id", "brand", "model", "body"]

# The nine warehouse tables, per layer, in creation order.
LAYERS = [
    ("raw", "cars_data", RAW_LISTING),
    ("raw", "cars_body_data", RAW_BODY),
    ("staging", "temp", BODY_DIM),
    ("staging", "cars_body_data", BODY_DIM),
    ("staging", "cars_classes_data", CLASS_DIM),
    ("staging", "cars_data", FACT),
    ("prod", "cars_body_data", BODY_DIM),
    ("prod", "cars_classes_data", CLASS_DIM),
    ("prod", "cars_data", FACT),
]
