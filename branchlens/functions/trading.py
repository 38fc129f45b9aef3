"""SQL expressions that classify trades, plans and orders."""

from branchlens import codes
from branchlens.functions.sql import is_in

IS_PURCHASE = is_in("trade_code", codes.PURCHASE_CODES)
IS_REDEMPTION = is_in("trade_code", codes.REDEMPTION)
IS_SWITCH = is_in("trade_code", codes.SWITCH_CODES)

# Any non-null wire number, even an empty string, means that the trade was wired.
IS_DIRECT = "wire_number IS NULL"
CHANNEL = f"IF({IS_DIRECT}, 'D', 'W')"

IS_ACTIVE_LEVERAGED = (
    f"plan_status = 'A' AND {is_in('plan_code', codes.LEVERAGED_PLAN_CODES)}"
)

# Versions are ordered by timestamp, then by horizon code, with nulls lowest.
LATEST_PROFILE = "array_max(profile_versions)"


def get_order_source(archived: str = "archived") -> str:
    """Return SQL for the source of an order version: ARCHIVE or SNAPSHOT."""
    return f"IF({archived}, 'ARCHIVE', 'SNAPSHOT')"
