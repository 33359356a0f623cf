"""The current and archived sale record layouts, and the SQL expressions that parse their fields.

The expressions are built as SQL strings because a record has two dozen fields: one `selectExpr` call is
planned much faster than several hundred `Column` calls. They expect a `fields` column containing the line
split on semicolons.
"""

from __future__ import annotations

CURRENT = "current_2001_to_present"
ARCHIVED = "archived_1990_to_2001"
DELIMITER = ";"
CURRENT_MIN_DELIMITERS = 24
STATE = "NSW"

# 1-based position of each source field, as (current layout, archived layout).
FIELD_POSITIONS = {
    "district_code": (2, 2),
    "property_id": (3, 5),
    "sale_counter": (4, None),
    "property_name": (6, None),
    "unit_number": (7, 6),
    "house_number": (8, 7),
    "street_name": (9, 8),
    "suburb": (10, 9),
    "post_code": (11, 10),
    "area": (12, 14),
    "area_type": (13, 15),
    "contract_date": (14, 11),
    "settlement_date": (15, None),
    "purchase_price": (16, 12),
    "zone_code": (17, 18),
    "nature_of_property": (18, None),
    "primary_purpose": (19, None),
    "strata_lot_number": (20, None),
    "sale_code": (22, None),
    "percent_interest_of_sale": (23, None),
    "dealing_number": (24, None),
    "land_description": (None, 13),
    "dimensions": (None, 16),
}

# Order matters: the first field that fails to parse is reported as the cause of a malformed record.
TYPED_FIELDS = (
    "contract_date",
    "settlement_date",
    "purchase_price",
    "area",
    "percent_interest_of_sale",
)
TEXT_FIELDS = tuple(name for name in FIELD_POSITIONS if name not in TYPED_FIELDS)

IS_CURRENT = f"size(fields) > {CURRENT_MIN_DELIMITERS}"
FILE_FORMAT = f"if({IS_CURRENT}, '{CURRENT}', '{ARCHIVED}')"

PROPERTY_TYPE = "if(coalesce(unit_number, strata_lot_number) IS NULL, 'House', 'Unit')"

# `||` propagates nulls, so the house number is omitted without a street, and the postcode without a suburb.
FULL_ADDRESS = f"""trim(concat_ws(', ',
    'Unit ' || unit_number,
    coalesce(house_number || ' ', '') || street_name,
    suburb || coalesce(' {STATE} ' || post_code, '')))"""

_COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"
_SLASHED_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_NUMBER_PATTERN = "[+-]?(?:[0-9]{1,15}(?:[.][0-9]*)?|[.][0-9]+)"
_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"


def field_text_sql(name: str) -> str:
    """Return SQL for a field's untrimmed text, or null if it is empty, out of bounds or not in the layout.

    An empty `district_code` stays empty, and an empty `percent_interest_of_sale` defaults to 100.
    """
    current_sql, archived_sql = (
        f"get(fields, {position - 1})" if position else "NULL"
        for position in FIELD_POSITIONS[name]
    )
    text_sql = f"if({IS_CURRENT}, {current_sql}, {archived_sql})"
    if name == "district_code":
        return text_sql
    default_sql = "'100'" if name == "percent_interest_of_sale" else "NULL"
    return f"if({text_sql} = '', {default_sql}, {text_sql})"


def typed_value_sql(name: str, text_col: str) -> str:
    """Return SQL that parses the typed field `name` from `text_col`, yielding null for invalid values.

    Spark's casts are more lenient than the publisher's formats (exponents, partial dates, tabs), so the
    text is validated against a regex first.
    """
    trimmed = f"trim({text_col})"

    def cast_if_matches(pattern: str, value_sql: str, sql_type: str) -> str:
        return rf"if({text_col} RLIKE r'\A *{pattern} *\z', try_cast({value_sql} AS {sql_type}), NULL)"

    iso_date_text = f"concat_ws('-', substr({trimmed}, 1, 4), substr({trimmed}, 5, 2), substr({trimmed}, 7, 2))"
    compact_date = cast_if_matches(_COMPACT_DATE_PATTERN, iso_date_text, "date")
    slashed_date = cast_if_matches(
        _SLASHED_DATE_PATTERN,
        f"array_join(reverse(split({trimmed}, '/')), '-')",
        "date",
    )
    return {
        "contract_date": f"if({IS_CURRENT}, {compact_date}, {slashed_date})",
        "settlement_date": compact_date,
        "purchase_price": cast_if_matches(_NUMBER_PATTERN, trimmed, "decimal(20,2)"),
        "area": cast_if_matches(_NUMBER_PATTERN, trimmed, "decimal(20,4)"),
        "percent_interest_of_sale": cast_if_matches(_INTEGER_PATTERN, trimmed, "int"),
    }[name]
