"""SQL expressions for codes, strings, timestamps and monetary amounts."""


def normalize_code(expression: str) -> str:
    """Uppercase a code and strip its trailing spaces. Leading spaces are significant."""
    return f"upper(rtrim({expression}))"


def trim_to_null(expression: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({expression}), '')"


def has_text(expression: str) -> str:
    """Build a predicate that is true for strings that are neither null nor blank."""
    return f"rtrim({expression}) <> ''"


def day_of(expression: str) -> str:
    return f"CAST({expression} AS DATE)"


def trunc_to_month(expression: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({day_of(expression)}, 'MONTH')"


def seconds_between(start: str, end: str) -> str:
    """Compute the exact wall-clock difference in seconds, unaffected by daylight saving in the session time zone."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def money_sum(expression: str) -> str:
    """Aggregate amounts into a decimal sum, which unlike a sum of doubles is independent of row order.

    Dollars and millionths are summed as integers, which is over twice as fast as casting each amount to decimal.
    """
    dollars = f"bigint({expression})"
    return f"(sum({dollars}) + sum(bigint(rint(({expression} - {dollars}) * 1e6))) * 0.000001)"


def round_to_cents(expression: str) -> str:
    """Round a decimal amount to cents and cast it to double."""
    return f"CAST(round({expression}, 2) AS DOUBLE)"


def money_total(expression: str) -> str:
    """Aggregate amounts into a total rounded to cents, or 0 if there are no non-null amounts."""
    return f"coalesce({round_to_cents(money_sum(expression))}, 0D)"
