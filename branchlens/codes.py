"""Back-office code values and business constants used by the jobs."""

from datetime import datetime

# Trade codes by trade type.
PURCHASE_CODES = (2111, 2211)
REDEMPTION = (7111, 7211, 7312, 7313, 7314, 7315)
SWITCH_CODES = (2260, 4511, 4611, 6511, 6611)
SWITCH_IN_CODES = (4611, 4711, 4910, 4911)

# Trade codes for external inflows to a plan. Redemptions are the outflows.
INFLOW_CODES = (2111, 2211, 4711, 4910, 4911)

# Mnemonics for purchases, redemptions and their reversals.
BUY_AND_SELL_MNEMONICS = ("PUR", "PURR", "RED", "REDR")

# Fund risk codes, and the fund type of a cash account.
MEDIUM_RISK_CODES = (30,)
HIGHER_RISK_CODES = (35, 40, 45, 50, 100)
CASH_FUND_TYPE = "CMA"

# Plan codes for leveraged accounts, which invest borrowed money.
LEVERAGED_PLAN_CODES = ("18", "41")

# Both jurisdiction codes for Quebec, which is excluded from the large-trade listing.
QUEBEC_CODES = ("PQ", "QC")

# Report column for each code in a plan's risk mix and goal mix. These codes are distinct from the fund risk scale.
RISK_MIX_COLUMNS = {
    "10": "risk_low",
    "20": "risk_low_medium",
    "40": "risk_medium",
    "60": "risk_medium_high",
    "80": "risk_high",
}
GOAL_MIX_COLUMNS = {
    "L": "goal_capital",
    "I": "goal_income",
    "G": "goal_growth",
    "M": "goal_max_growth",
    "S": "goal_speculative",
}
MIX_CODES_UP_TO_MEDIUM = ("10", "20", "40")
MIX_CODES_ABOVE_MEDIUM = ("60", "80")

# Labels for a client's investment knowledge level.
KNOWLEDGE_LABELS = {"N": "Poor", "M": "Fair", "H": "Good", "E": "Excellent"}

# Audited tables that hold know-your-client (KYC) data.
KYC_TABLES = (
    "KYC",
    "KYC_PLN",
    "IVR",
    "IVR_MKTG",
    "PLN",
    "PLN_BENE",
    "PLN_COLLATERAL",
    "CET_ADR",
    "CET_EFT",
    "CET_PHN",
    "CET_FOREIGN_TAX",
    "CET_FOREIGN_TAX_STATUS",
)

# Metadata fields that do not count as KYC changes: the editing user, and any field whose name has a date marker.
EDITING_USER_FIELD = "USER_SYSID"
DATE_FIELD_MARKERS = ("_DT", "DATE")

# Audited contact fields, the placeholder for a missing address, and the locations of bank details and plan profiles.
CONTACT_FIELDS = ("ADDRESS", "PHONE", "BANK_ACCOUNT")
PLACEHOLDER_CONTACT = "HOLD AT BRANCH"
BANK_TABLE = "CET_EFT"
BANK_FIELD = "BANK_ACCOUNT"
PLAN_PROFILE_TABLE = "KYC_PLN"

# Sentinel values: the rep on a grant that covers all reps, the branch of a head office user, and an unknown birth date.
ALL_REPS = 0
HEAD_OFFICE = 0
UNKNOWN_BIRTH_DATE = datetime(1900, 1, 1)

# Minimum age of a senior client, and the minimum trade amounts that require supervision.
SENIOR_AGE = 70
SUPERVISED_AMOUNT = 10_000
SUPERVISED_HIGHER_RISK_AMOUNT = 2_500
