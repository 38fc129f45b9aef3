"""SQL expressions for the names, ages and labels of clients, reps and staff."""

from datetime import datetime

from branchlens import codes
from branchlens.functions.sql import literal, map_codes

# Firms have no personal tax ID, so the field is null, blank or all zeros.
IS_PERSON = "coalesce(translate(tax_id, '0 ', '') <> '', FALSE)"

# A null first or last name makes the full name null, since a partial name would be misleading.
CLIENT_NAME = f"IF({IS_PERSON}, concat(last_name, ', ', first_name), registered_name)"
REP_NAME = "concat(first_name, ' ', last_name)"

KNOWN_BIRTH_DATE = f"nullif(birth_date, {literal(codes.UNKNOWN_BIRTH_DATE)})"
BIRTH_DATE_OR_PLACEHOLDER = f"coalesce(birth_date, {literal(codes.UNKNOWN_BIRTH_DATE)})"

KNOWLEDGE_LABEL = map_codes(
    "trim(knowledge_code)", codes.KNOWLEDGE_LABELS, otherwise="trim(knowledge_code)"
)

# Trades with no entry user were created by the batch process.
ENTRY_USER = "IF(coalesce(entry_user_id, 0) = 0, 'Batch User', user_name)"


def calendar_age_sql(as_of: datetime) -> str:
    """Return SQL for the age reached in the calendar year of ``as_of``, or 0 if unknown. Used by trade samples."""
    return f"coalesce({as_of.year} - year({KNOWN_BIRTH_DATE}), 0)"


def exact_age_sql(as_of: datetime) -> str:
    """Return SQL for the age in completed years at ``as_of``. Used by KYC samples.

    A 29 February birthday falls on the 28th in non-leap years. The age is null if the birth date is null, and the
    placeholder birth date is treated as a real date.
    """
    years = f"({as_of.year} - year(birth_date))"
    return f"({years} - IF(birth_date + make_ym_interval({years}) > {literal(as_of)}, 1, 0))"
