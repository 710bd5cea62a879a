"""Table schemas, length limits and the raw-to-table column mapping.

The register table keeps the snapshot's text columns bounded; the limits are
part of its definition and are applied while loading (text is cut, never
rejected, for being long).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Maximum characters per register text column.
REGISTER_TEXT_LIMITS: dict[str, int] = {
    "company_number": 20,
    "company_name": 255,
    "company_category": 100,
    "company_status": 50,
    "country_of_origin": 100,
    "sic_code": 255,
}

# Maximum characters of the live status promoted out of the profile.
LIVE_STATUS_LIMIT = 50

# Register table column <- raw snapshot column.  Columns of the raw delivery
# that are not listed here (post town, dissolution date, accounts category,
# secondary SIC texts) are not loaded.
REGISTER_SOURCE_COLUMNS: dict[str, str] = {
    "company_number": "company_number",
    "company_name": "company_name",
    "company_category": "company_category",
    "company_status": "company_status",
    "country_of_origin": "country_of_origin",
    "incorporation_date": "incorporation_date",
    "sic_code": "sic_text_1",
    "no_mortgages": "num_mort_charges",
    "mortgages_outstanding": "num_mort_outstanding",
    "mortgages_part_satisfied": "num_mort_part_satisfied",
    "mortgages_satisfied": "num_mort_satisfied",
}

# Headers of the register's published CSV archive, mapped to raw column names.
ARCHIVE_HEADERS: dict[str, str] = {
    "CompanyName": "company_name",
    "CompanyNumber": "company_number",
    "CompanyCategory": "company_category",
    "CompanyStatus": "company_status",
    "CountryOfOrigin": "country_of_origin",
    "IncorporationDate": "incorporation_date",
    "SICCode.SicText_1": "sic_text_1",
    "Mortgages.NumMortCharges": "num_mort_charges",
    "Mortgages.NumMortOutstanding": "num_mort_outstanding",
    "Mortgages.NumMortPartSatisfied": "num_mort_part_satisfied",
    "Mortgages.NumMortSatisfied": "num_mort_satisfied",
}

COUNT_COLUMNS = ["no_mortgages", "mortgages_outstanding", "mortgages_part_satisfied", "mortgages_satisfied"]

REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("company_number", T.StringType(), False),
        T.StructField("company_name", T.StringType(), False),
        T.StructField("company_category", T.StringType(), False),
        T.StructField("company_status", T.StringType(), False),
        T.StructField("country_of_origin", T.StringType(), False),
        T.StructField("incorporation_date", T.DateType(), True),
        T.StructField("sic_code", T.StringType(), True),
        T.StructField("no_mortgages", T.IntegerType(), False),
        T.StructField("mortgages_outstanding", T.IntegerType(), False),
        T.StructField("mortgages_part_satisfied", T.IntegerType(), False),
        T.StructField("mortgages_satisfied", T.IntegerType(), False),
    ]
)

REGISTER_COLUMNS = [f.name for f in REGISTER_SCHEMA.fields]

# Live table as this package stores it: JSON documents as VARIANT.  Stored
# tables written by other tools may hold the same documents as JSON text;
# readers accept both (see functions.json.as_variant).
LIVE_SCHEMA = T.StructType(
    [
        T.StructField("company_number", T.StringType(), False),
        T.StructField("company_status", T.StringType(), True),
        T.StructField("profile_data", T.VariantType(), True),
        T.StructField("filing_history", T.VariantType(), True),
    ]
)

LIVE_COLUMNS = [f.name for f in LIVE_SCHEMA.fields]

# One row per landed fetch attempt of the live profile service.
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("company_number", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("profile_status", T.IntegerType(), True),
        T.StructField("profile_body", T.StringType(), True),
        T.StructField("history_status", T.IntegerType(), True),
        T.StructField("history_body", T.StringType(), True),
    ]
)

RAW_REGISTER_TEXT_COLUMNS = [
    "company_name",
    "company_number",
    "reg_address_post_town",
    "company_category",
    "company_status",
    "country_of_origin",
    "dissolution_date",
    "incorporation_date",
    "accounts_category",
    "num_mort_charges",
    "num_mort_outstanding",
    "num_mort_part_satisfied",
    "num_mort_satisfied",
    "sic_text_1",
    "sic_text_2",
    "sic_text_3",
    "sic_text_4",
]

RAW_REGISTER_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_REGISTER_TEXT_COLUMNS]
)
