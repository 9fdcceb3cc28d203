"""Strict JSON parsing. Spark's defaults are more permissive than the JSON specification."""

from chandlery.functions.sql import let, full_match

INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*)"
NUMBER_PATTERN = INTEGER_PATTERN + "(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"

END_SENTINEL = "end of the JSON text"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches everything up to and including the next square bracket outside a string literal.
_NEXT_BRACKET_PATTERN = r'(?:[^"\[\]]++|"(?:[^"\\]++|\\.)*+")*+[\[\]]'


def parse_json_strict(text: str, schema: str, sentinel: str) -> str:
    """Parse text as exactly one JSON value matching ``schema``, returning null otherwise.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second must be ``sentinel``, a JSON value of that type.
    """
    pair_expr = f"from_json(concat('[', {text}, ',{sentinel}]'), 'array<{schema}>', {_STRICT_JSON_OPTIONS})"
    ends_with_sentinel = (
        f"size(pair) = 2 AND get(pair, 1) = from_json('{sentinel}', '{schema}')"
    )
    return let("pair", pair_expr, f"IF({ends_with_sentinel}, get(pair, 0), NULL)")


def extract_inner_arrays(text: str) -> str:
    """Extract the elements of a valid JSON array of arrays as verbatim substrings.

    If the n-th opening bracket has index ``at`` among all brackets, ``at - n`` closing brackets
    precede it, so its depth is ``2n - at``. This takes linear time and needs no running count.
    """

    def find_bracket_indices(bracket: str, depth_predicate: str) -> str:
        indices = f"filter(sequence(0, size(pieces) - 1), at -> endswith(pieces[at], '{bracket}'))"
        return f"filter({indices}, (at, n) -> {depth_predicate})"

    starts = find_bracket_indices("[", "2 * n - at = 1")
    ends = find_bracket_indices("]", "at - 2 * n = 2")
    element_expr = "'[' || array_join(transform(sequence(opens + 1, closes), at -> pieces[at]), '')"
    tokens_expr = rf"regexp_extract_all({text}, r'\G{_NEXT_BRACKET_PATTERN}', 0)"
    return let(
        "pieces",
        tokens_expr,
        f"zip_with({starts}, {ends}, (opens, closes) -> {element_expr})",
    )


def to_integer(text: str, dtype: str) -> str:
    """Cast a JSON integer (no decimal point or exponent); null if invalid or out of range."""
    return f"IF({full_match(text, INTEGER_PATTERN)}, try_cast({text} AS {dtype}), NULL)"


def to_finite_double(text: str) -> str:
    """Cast a JSON number to the nearest double; null on invalid input or overflow."""
    cast_expr = (
        f"IF({full_match(text, NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"
    )
    return let("number", cast_expr, "IF(abs(number) < double('inf'), number, NULL)")
