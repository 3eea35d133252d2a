"""Strict parsing of JSON objects stored in string columns.

A *document* is the parsed form of such a string. It is null unless the string is
exactly one valid JSON object with no duplicate keys. Fields are converted to strings
only on demand, because that conversion is more expensive than parsing.
"""

from secrets import token_hex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.exponents import expand_exponents
from changeloom.functions.sql import literal

_JSON_WHITESPACE = r"' \t\r\n'"

# Spark's parser stops after the first value and ignores trailing content. Each
# string is therefore parsed as [text, marker]: the marker is the second element
# only if nothing follows the object. Its name is random so that input data cannot spoof it.
_OBJECT_PATH = "$[0]"
_MARKER_NAME = token_hex(6)
_MARKER = f'{{"{_MARKER_NAME}":0}}'
_MARKER_PATH = f'$[1]["{_MARKER_NAME}"]'


def with_parsed_json(df: DataFrame, **sources: str) -> DataFrame:
    """Add a parsed document column for each ``output_column=source_column`` keyword argument."""
    # Use a separate projection so the rarely needed exponent rewrite does not disable codegen for parsing.
    json_exprs = {
        f"{name}_json": expand_exponents(source) for name, source in sources.items()
    }
    normalized_df = df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in json_exprs.items())
    )
    parsed_df = evaluate_once(
        normalized_df, **dict(zip(sources, map(_parse_document, json_exprs)))
    ).drop(*json_exprs)
    return parsed_df.withColumns(
        {
            name: F.expr(
                f"IF(variant_get({name}, '{_MARKER_PATH}') IS NULL, NULL, {name})"
            )
            for name in sources
        }
    )


def parse_variants(df: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as VARIANT. Anything other than exactly one valid JSON value, of any type, becomes null."""
    parsed_df = df.withColumns(
        {name: F.expr(_parse_with_marker(expand_exponents(name))) for name in columns}
    )
    template = f"IF(variant_get({{0}}, '{_MARKER_PATH}') IS NULL, NULL, variant_get({{0}}, '{_OBJECT_PATH}'))"
    return parsed_df.withColumns(
        {name: F.expr(template.format(name)) for name in columns}
    )


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns without letting predicate pushdown re-evaluate them.

    Catalyst inlines a projected expression into every filter that it pushes
    down, but it cannot push a filter below the generator that produces its input.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def get_field(document: str, *field_names: str) -> str:
    """Return SQL for the VARIANT at a path of exact field names. A missing field is SQL NULL; a JSON null is not."""
    return _get_path(document, field_names, "VARIANT")


def text(document: str, *field_names: str) -> str:
    """Return SQL for a field's string value, or compact JSON for other types. Null if missing or JSON null."""
    return _get_path(document, field_names, "STRING")


def get_object_fields(document: str, *field_names: str) -> str:
    """Return SQL for the object at a path as a map of VARIANT values. Null if it is not an object."""
    return _get_path(document, field_names, "MAP<STRING, VARIANT>")


def _parse_document(source: str) -> str:
    starts_with_brace = (
        f"startswith(trim(LEADING {_JSON_WHITESPACE} FROM {source}), '{{')"
    )
    return f"IF({starts_with_brace}, {_parse_with_marker(source)}, NULL)"


def _parse_with_marker(source: str) -> str:
    return f"try_parse_json(concat('[', {source}, ',{_MARKER}]'))"


def _get_path(document: str, field_names: tuple[str, ...], sql_type: str) -> str:
    value, path = document, _OBJECT_PATH
    for name in field_names:
        if '"' in name:
            # The path syntax cannot escape quotes, so use a map lookup for this field.
            value = f"try_variant_get({value}, {literal(path)}, 'MAP<STRING, VARIANT>')[{literal(name)}]"
            path = "$"
        else:
            path += f'["{name}"]'
    return f"try_variant_get({value}, {literal(path)}, '{sql_type}')"
