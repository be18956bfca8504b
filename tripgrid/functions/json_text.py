"""Strict JSON validation."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'broken')"
)


def is_json(text: str) -> str:
    """Return a predicate that is true for valid JSON of any type and false for invalid or null.

    Spark's parsers ignore trailing content after the first value. The text is exactly one value if
    it parses as both an array element and an object member. Neither parse materialises the value.
    """
    as_element = f"json_array_length(concat('[', {text}, ']'))"
    as_member = f"""from_json(concat('{{"value":', {text}, '}}'), 'broken string', {_STRICT_JSON_OPTIONS})"""
    return f"({as_element} <=> 1 AND {as_member}.broken IS NULL)"
