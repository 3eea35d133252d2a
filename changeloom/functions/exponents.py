"""Convert JSON numbers from scientific notation to plain decimal notation.

Spark parses ``1000`` as an integer but ``1e3`` as floating point. Shifting the decimal point in the raw JSON
before parsing gives both the same exact value, type and string representation, at any nesting depth.
"""

from changeloom.functions.sql import literal

_MAY_HAVE_EXPONENT = literal(r"[0-9][eE][-+]?[0-9]++\s*+[,}\]]")

# Matches a string, a run of numeric characters, or a run of anything else. The tokens cover the entire input.
_TOKEN = literal(r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.0-9eE]++|[^-+.0-9eE"]++')

# Captures sign, integer part, fraction and exponent. Exponents of 100 or more exceed 38 digits and are not expanded.
_NUMBER = literal(r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]([-+]?0*[0-9]{1,2})\z")
_LEADING_ZEROS = literal(r"\A0+(?=[0-9])")


def expand_exponents(text: str) -> str:
    """Return SQL that rewrites JSON numbers in plain notation, leaving strings and invalid tokens unchanged."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(token, {_NUMBER}, {group})" for group in range(1, 5)
    )
    padded = f"concat(repeat('0', 100), {integer_part}, {fraction}, repeat('0', 100))"
    shifted = f"overlay({padded} PLACING '.' FROM 101 + length({integer_part}) + INT({exponent}) FOR 0)"
    trimmed = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {shifted}))"
    plain = f"concat({sign}, regexp_replace({trimmed}, {_LEADING_ZEROS}, ''))"
    tokens = f"transform(regexp_extract_all({text}, {_TOKEN}, 0), token -> IF(token RLIKE {_NUMBER}, {plain}, token))"
    return f"IF({text} RLIKE {_MAY_HAVE_EXPONENT}, array_join({tokens}, ''), {text})"
