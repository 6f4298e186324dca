"""Declared schemas of the raw inputs and of the main outputs.

Inputs are always read with these schemas, never inferred: a retyped column fails
loudly at read time, and columns that the schema doesn't name are not read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs -----------------------------------------------------------------

COUNTRIES = "ou_uid string, ou_name string"
ORG_UNITS = "uid string, name string, parent_uid string, level int"
DATA_ELEMENTS = "de_uid string, de_name string, indicator string, source string"
CATEGORY_COMBOS = "coc_uid string, coc_name string"
PERIODS = "pe_uid string, iso string, fiscal_year int, start_date date, end_date date"
IMPORT_HISTORY = (
    "ou_name string, period int, indicator string, has_disag_mapping string, "
    "has_mapping_result_data string, has_results_data string, imported_at timestamp")
USERS = (
    "user_id bigint, username string, user_groups array<string>, "
    "user_roles array<string>, user_orgunits array<string>")
FACILITIES = "facility_uid string, facility_name string, parent_uid string, level int"
SITE_ATTRIBUTES = "facility_uid string, moh_id string, longitude double, latitude double"
SITE_ATTRIBUTE_CHANGES = (
    "facility_uid string, changed_at timestamp, moh_id string, longitude double, latitude double")
INDICATOR_VALUES = (
    "facility_uid string, de_uid string, coc_uid string, period int, value double, "
    "last_updated timestamp, ou_uid string, comment string")
EMR_VALUES = "facility_uid string, de_uid string, coc_uid string, pe_uid string, value double"

INPUTS = {
    "countries": COUNTRIES,
    "org_units": ORG_UNITS,
    "data_elements": DATA_ELEMENTS,
    "category_combos": CATEGORY_COMBOS,
    "periods": PERIODS,
    "import_history": IMPORT_HISTORY,
    "users": USERS,
    "facilities": FACILITIES,
    "site_attributes": SITE_ATTRIBUTES,
    "site_attribute_changes": SITE_ATTRIBUTE_CHANGES,
    "indicator_values": INDICATOR_VALUES,
    "emr_values": EMR_VALUES,
}

# Outputs --------------------------------------------------------------------

CLEAN_VALUES = (
    "facility_uid string, de_uid string, coc_uid string, period int, indicator string, "
    "source string, value double, last_updated timestamp, ou_uid string")
QUARANTINE = (
    "facility_uid string, de_uid string, coc_uid string, period int, value double, "
    "last_updated timestamp, ou_uid string, reason string")
COMBINED = (
    "ou string, ou_uid string, snu1 string, snu1_uid string, snu2 string, snu2_uid string, "
    "snu3 string, snu3_uid string, facility string, facility_uid string, indicator string, "
    "period int, moh double, pepfar double, reported_by string, ou_weighting double, "
    "ou_concordance double, snu1_concordance double, snu2_concordance double, "
    "emr_concordance double, absolute_difference double, emr_present boolean, "
    "moh_id string, longitude double, latitude double")
EXPORT_ROWS = (
    "ou string, facility_uid string, indicator string, period int, moh double, "
    "pepfar double, reported_by string, facility_hierarchy string, difference double")


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "binary": T.BinaryType(), "array<string>": T.ArrayType(T.StringType()),
}


def _fields(ddl: str) -> list[tuple[str, str]]:
    """Split a flat column list ``"a string, b array<string>"`` into (name, type)."""
    out = []
    for part in ddl.split(", "):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def struct(ddl: str) -> T.StructType:
    """StructType of a flat column list (all columns nullable)."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in _fields(ddl)])


def column_names(ddl: str) -> list[str]:
    return [n for n, _ in _fields(ddl)]
