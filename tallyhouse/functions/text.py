"""String formatting for SQL identifiers, literals, binary values and cohorts."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct, to_json

# Include nulls and microseconds so that distinct cohorts never serialize to the same string.
_COHORT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(*parts: str) -> str:
    """Build a dot-separated SQL identifier, quoting each part so it can contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def string_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for DDL statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lower_hex(value: Column) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return lower(F.hex(value))


def cohort_json(columns: Collection[str]) -> Column:
    """Serialize a cohort as compact JSON, with ``label`` followed by ``columns`` sorted by name."""
    return to_json(struct("label", *sorted(columns)), _COHORT_JSON_OPTIONS)
