"""SQL text fragments for the plain-SQL statements that sit beside each report.

Every report is also stated in plain SQL over the raw tables (DuckDB dialect); the tests compare the DataFrame plans
with those statements. These helpers spell out the few expressions that need care there.
"""


def round_ratio(a: str, b: str, places: int, precision: int = 20) -> str:
    """``round(a / b, places)``, halves away from zero, for integral ``a`` and ``b``, as ``DECIMAL(precision,
    places)``; NULL when ``b`` is 0. Integer division keeps it exact (a floating division would not be)."""
    m = 10 ** places
    x, y = f"CAST(({a}) AS HUGEINT)", f"CAST(({b}) AS HUGEINT)"
    q = f"sign({x}) * sign({y}) * ((2 * abs({x}) * {m} + abs({y})) // (2 * abs({y})))"
    step = f"0.{'0' * (places - 1)}1" if places else "1"
    scaled = f"CAST({q} AS DECIMAL(38,0)) * CAST({step} AS DECIMAL({places + 1},{places}))"
    return f"CASE WHEN ({b}) <> 0 THEN CAST({scaled} AS DECIMAL({precision},{places})) END"


def cents(money: str) -> str:
    """A two-decimal amount as integral cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"


def month_start(ts: str) -> str:
    """First day of the month of a timestamp, as a date."""
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def micros(start: str, end: str) -> str:
    """``end - start`` in microseconds."""
    return f"date_diff('microsecond', {start}, {end})"
