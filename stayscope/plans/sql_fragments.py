"""DuckDB SQL fragments that state the shared parsing rules as plain SQL.

The plans' reference SQL is built from these, so that the rule for a price,
a day and a mean is written once.  The SQL runs over views named after the
raw tables.
"""

# A price's value: every $ and comma removed, outer spaces ignored, as a decimal.
PRICE_VALUE_SQL = "TRY_CAST(trim(replace(replace({c}, '$', ''), ',', '')) AS DECIMAL(28,6))"

# A valid day: YYYY-MM-DD naming a real day, else NULL.
NIGHT_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN TRY_CAST({c} AS DATE) END")

# Mean of an exact money column: decimal sum over the non-NULL count.
MEAN_MONEY_SQL = "(sum({c})::DOUBLE / nullif(count({c}), 0))"

# Calendar rows with the parsed night and price value.
CALENDAR_PARSED_SQL = (
    "SELECT listing_id, " + NIGHT_SQL.format(c="date") + " AS night, available, price, "
    + PRICE_VALUE_SQL.format(c="price") + " AS price_value FROM listing_calendar"
)
