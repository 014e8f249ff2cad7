"""Parameters that are either a numeric literal or a column name."""

Parameter = float | str


def double(value: Parameter) -> str:
    """Render a parameter as SQL. Numbers become doubles, as Spark parses ``0.07`` as a decimal."""
    return value if isinstance(value, str) else f"{float(value)!r}D"
