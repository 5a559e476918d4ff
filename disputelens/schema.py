"""Declared schemas of the input tables and the stored summaries.

Every read uses one of these; nothing is inferred.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# One row per dispute record as delivered in a quarterly file.
FILINGS = T.StructType([
    T.StructField("dispute_id", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("initiated_on", T.DateType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("provider_npi", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("payer_name", T.StringType()),
    T.StructField("provider_won", T.BooleanType()),
    T.StructField("is_batched", T.BooleanType()),
    T.StructField("qpa", MONEY),
    T.StructField("provider_offer", MONEY),
    T.StructField("payer_offer", MONEY),
    T.StructField("idre_fee", MONEY),
])
FILING_COLUMNS = [f.name for f in FILINGS.fields]

REGISTRY = T.StructType([
    T.StructField("npi", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("primary_specialty", T.StringType()),
    T.StructField("enumerated_on", T.DateType()),
    T.StructField("deactivated_on", T.DateType()),
])

CASE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("provider_npi", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("finding", T.StringType()),
])

STATE_CODES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_territory", T.BooleanType()),
])

# Lines of delivered CSV files, below each file's header.
CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Provider searches as typed.
NAME_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("searched_at", T.TimestampType()),
    T.StructField("term", T.StringType()),
])

INPUT_TABLES = {
    "dispute_filings": FILINGS,
    "provider_registry": REGISTRY,
    "case_reviews": CASE_REVIEWS,
    "state_codes": STATE_CODES,
    "csv_lines": CSV_LINES,
    "name_searches": NAME_SEARCHES,
}


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "boolean": T.BooleanType(), "decimal(28,2)": MONEY_SUM, "decimal(18,2)": MONEY,
}


def _schema(ddl: str) -> T.StructType:
    """A struct from ``name type, ...`` with simple types (no session needed)."""
    fields = []
    for part in ddl.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind.strip()]))
    return T.StructType(fields)


# The ten dashboard summary tables, as stored.
SUMMARIES = {
    "summary_overview": _schema(
        "total_disputes bigint, provider_win_rate double, batch_rate double, "
        "total_idre_fees decimal(28,2), quarters_covered bigint, last_updated timestamp"),
    "summary_providers": _schema(
        "provider_name string, total_disputes bigint, win_rate double, batch_rate double, "
        "states_count bigint, top_specialty string, pct_of_total double"),
    "summary_states": _schema(
        "state string, total_disputes bigint, win_rate double, pct_of_total double, "
        "top_provider string"),
    "summary_specialties": _schema(
        "specialty string, total_disputes bigint, win_rate double, pct_of_total double"),
    "summary_payers": _schema(
        "payer_name string, total_disputes bigint, loss_rate double"),
    "summary_quarterly": _schema(
        "quarter string, total_disputes bigint, win_rate double, batch_rate double"),
    "state_providers": _schema(
        "state string, provider_name string, total_disputes bigint"),
    "state_specialties": _schema(
        "state string, specialty string, total_disputes bigint"),
    "state_payers": _schema(
        "state string, payer_name string, total_disputes bigint"),
    "state_quarterly": _schema(
        "state string, quarter string, total_disputes bigint"),
}

RISK_REPORT = _schema(
    "entity string, disputes bigint, win_rate_text string, threat_level int, indicators string")

# Delivered text that could not be read into its column.
UNREAD = T.StructField("unread", T.ArrayType(T.StructType([
    T.StructField("column", T.StringType()), T.StructField("value", T.StringType())])))
