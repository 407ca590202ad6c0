"""Strict parsing of JSON columns: a cell is valid only if it contains exactly one well-formed object.

Spark's parsers stop after the first value and ignore trailing content. Each cell is therefore parsed as the first
element of an array that ends in a sentinel, and is accepted only if the sentinel is parsed as the second element.

These helpers take and return SQL strings. A table has dozens of JSON fields, and one parsed expression per field is
far cheaper to build than the equivalent tree of Column calls.
"""

from collections.abc import Iterable, Sequence

from visitmill.functions.text import to_sql_literal, quoted

# Keys in the export never contain dots, so they cannot collide with the sentinel.
_SENTINEL_KEY = "end.of.cell"
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def _wrap_with_sentinel(cell: str, prefix: str = "", suffix: str = "") -> str:
    return f"""concat('{prefix}[', {cell}, ',{{"{_SENTINEL_KEY}":true}}]{suffix}')"""


def is_json_object(cell: str) -> str:
    """Return a SQL predicate that checks whether the cell is one well-formed JSON object. It is never null."""
    expected = f"array(named_struct('{_SENTINEL_KEY}', CAST(NULL AS boolean)), named_struct('{_SENTINEL_KEY}', true))"
    return f"(from_json({_wrap_with_sentinel(cell)}, 'array<struct<`{_SENTINEL_KEY}`: boolean>>', {_OPTIONS}) <=> {expected})"


def parse_json_fields(cell: str, key_paths: Iterable[Sequence[str]]) -> str:
    """Parse only the given fields of a cell into a struct of strings. Pass the resulting column to ``content``."""
    fields = ", ".join(_build_struct_fields([*key_paths, [_SENTINEL_KEY]]))
    return _parse(cell, f"struct<{fields}>")


def parse_json_map(cell: str) -> str:
    """Parse a cell into a map from each key to its value as a string. Pass the resulting column to ``content``."""
    return _parse(cell, "map<string, string>")


def _parse(cell: str, data_type: str) -> str:
    document = _wrap_with_sentinel(cell, '{"elements":', "}")
    return f"from_json({document}, {to_sql_literal(f'elements array<{data_type}>, fault string')}, {_OPTIONS})"


def _build_struct_fields(key_paths: Iterable[Sequence[str]]) -> list[str]:
    child_paths: dict[str, list[Sequence[str]]] = {}
    for key, *rest in key_paths:
        child_paths.setdefault(key, []).extend([rest] if rest else [])
    return [
        (
            f"{quoted(key)}: struct<{', '.join(_build_struct_fields(paths))}>"
            if paths
            else f"{quoted(key)}: string"
        )
        for key, paths in child_paths.items()
    ]


def content(parsed: str, cell: str) -> str:
    """Extract the struct or map from a parsed cell, or null if the cell is not one well-formed object.

    The parser continues after an error. That is acceptable for a type mismatch but not for malformed JSON,
    so the few cells flagged as corrupt records are revalidated.
    """
    elements = f"{parsed}.elements"
    is_complete = (
        f"size({elements}) = 2 AND get({elements}, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    )
    return f"IF({is_complete} AND ({parsed}.fault IS NULL OR {is_json_object(cell)}), get({elements}, 0), NULL)"


def infer_json_type(raw_value: str, cell: str, keys: Sequence[str]) -> str:
    """Infer 'STRING', 'BOOLEAN' or 'OBJECT' for the value at ``keys`` in a cell, given its string form ``raw_value``.

    When read as a string, ``true`` looks like ``"true"`` and an object looks like a string starting with a brace.
    Only these ambiguous values trigger a second, typed parse. That rare path uses a lambda, which Spark's codegen does
    not inline: repeating it for dozens of fields would make the generated method too large for the JVM to optimise.
    """
    value = "try_parse_json(cell)"
    for key in keys:
        value = f"try_cast({value} AS map<string, variant>)[{key}]"
    exact_type = f"transform(array({cell}), cell -> substring_index(schema_of_variant({value}), '<', 1))[0]"
    return f"IF({raw_value} IN ('true', 'false') OR startswith({raw_value}, '{{'), {exact_type}, 'STRING')"


def json_value_to_string(raw_value: str, type_name: str) -> str:
    """Convert a JSON value to a string: strings are unchanged, booleans become 'True' or 'False', objects null."""
    return (
        f"CASE {type_name} WHEN 'STRING' THEN {raw_value} "
        f"WHEN 'BOOLEAN' THEN IF({raw_value} = 'true', 'True', 'False') END"
    )
