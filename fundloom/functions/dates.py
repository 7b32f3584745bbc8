"""Strict date parsing: anything but a valid date in exactly the expected format returns null.

A regex validates the format and a cast validates the date. This is several times faster than
`to_date` with a format, and it does not depend on the session's ANSI mode or parser policy.
"""


def iso_date(text: str) -> str:
    """Parse `yyyy-MM-dd`, treating year 0000 as invalid."""
    matches_format = rf"{text} RLIKE r'\A\d\d\d\d-\d\d-\d\d\z' AND {text} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS date) END"


def iso_month(text: str) -> str:
    """Parse `yyyy-MM` as the first day of that month."""
    matches_format = rf"{text} RLIKE r'\A\d\d\d\d-\d\d\z' AND {text} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS date) END"


def day_first_date(text: str, separator: str = "-") -> str:
    """Parse `dd-MM-yyyy`, optionally with a different single-character separator."""
    matches_format = (
        rf"{text} RLIKE r'\A\d\d[{separator}]\d\d[{separator}](?!0000)\d\d\d\d\z'"
    )
    iso_text = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return f"CASE WHEN {matches_format} THEN try_cast({iso_text} AS date) END"


def parse_date(text: str) -> str:
    """Parse `yyyy-MM-dd`, `dd-MM-yyyy`, `dd/MM/yyyy` or `yyyy-MM`."""
    parse_exprs = (
        iso_date(text),
        day_first_date(text),
        day_first_date(text, "/"),
        iso_month(text),
    )
    return f"coalesce({', '.join(parse_exprs)})"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Return a month index that increases by one per calendar month, across years."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"
