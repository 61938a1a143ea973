"""Text literal codecs as column expressions.

* Database array literals (``{"a","b"}``) for text-array columns that pass
  through delimited staging files.
* Python-literal record text (``{'id': 1, 'ok': True, 'x': None}``) turned
  into JSON without touching the text inside quotes.
* A fixed wrapper around a JSON payload, stripped only when it is whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- array literals

# One element of an array literal: a double-quoted string with backslash
# escapes, or a bare word (NULL or an unquoted value). Quoted strings use the
# unrolled form with possessive quantifiers so long values do not recurse
# once per character in the regex engine.
_ARRAY_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,{}"\s][^,{}"]*+'


def encode_array_literal(arr: Column) -> Column:
    """``ARRAY<STRING>`` to ``{"e1","e2"}``.

    Every element is double-quoted with ``"`` and ``\\`` escaped by a
    backslash, so commas, quotes, braces and spaces survive. An empty list
    gives ``{}``, a NULL list NULL, and a NULL element the bare word NULL.
    """
    def quote(x: Column) -> Column:
        escaped = F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', r'\\"')
        return F.when(x.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))

    return F.when(arr.isNotNull(),
                  F.concat(F.lit("{"), F.array_join(F.transform(arr, quote), ","), F.lit("}")))


def decode_array_literal(text: Column) -> Column:
    """``{"e1","e2"}`` back to ``ARRAY<STRING>``; the inverse of the encoder.

    Quoted elements lose their quotes and escapes; a bare NULL is a NULL
    element; other bare words are trimmed. ``{}`` is the empty list.
    """
    def unquote(tok: Column) -> Column:
        inner = F.regexp_replace(tok.substr(F.lit(2), F.length(tok) - 2), r"\\(.)", "$1")
        return (F.when(tok.startswith('"'), inner)
                .when(F.upper(F.trim(tok)) == "NULL", F.lit(None).cast("string"))
                .otherwise(F.trim(tok)))

    return F.when(text.isNotNull(),
                  F.transform(F.regexp_extract_all(text, F.lit(_ARRAY_TOKEN), 0), unquote))


# ---------------------------------------------------------------- Python literals

# Tokens of a Python literal: quoted strings (either quote), words, numbers
# and punctuation. Text outside these tokens (blanks) is dropped.
_PY_TOKEN = (r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
             r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
             r"|[A-Za-z_][A-Za-z_0-9]*"
             r"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
             r"|[{}\[\]:,()]")
_PLACEHOLDER = "\u0000"
_WIDE_ESCAPE = r"\\U([0-9a-fA-F]{8})"


def _python_string_to_json(tok: Column) -> Column:
    """A quoted Python string token to a JSON string token."""
    inner = tok.substr(F.lit(2), F.length(tok) - 2)
    s = F.regexp_replace(inner, r"\\\\", _PLACEHOLDER)         # park escaped backslashes
    s = F.regexp_replace(s, r"\\'", "'")                        # \' needs no escape in JSON
    s = F.regexp_replace(s, '"', r'\\"')                        # bare " must be escaped
    s = F.regexp_replace(s, r'\\\\"', r'\\"')                   # ...unless it already was
    s = F.regexp_replace(s, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")  # \xNN is \u00NN in JSON
    # \UNNNNNNNN has no JSON form; the character itself takes its place.
    wide = F.transform(F.regexp_extract_all(s, F.lit(_WIDE_ESCAPE), 1), lambda h: F.decode(F.unhex(h), "UTF-32"))
    s = F.when(s.rlike(_WIDE_ESCAPE), F.array_join(F.zip_with(
        F.split(s, _WIDE_ESCAPE, -1), wide, lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))), "")).otherwise(s)
    s = F.regexp_replace(s, _PLACEHOLDER, r"\\\\")
    return F.concat(F.lit('"'), s, F.lit('"'))


def python_literal_to_json(text: Column) -> Column:
    """Python-literal record text to JSON text.

    Bare ``None``, ``True`` and ``False`` become ``null``, ``true`` and
    ``false``; tuples become arrays; quoted strings keep their content, so
    quoted words like 'None', '[x]' or apostrophes are untouched.
    """
    def convert(tok: Column) -> Column:
        return (F.when(tok.startswith("'") | tok.startswith('"'), _python_string_to_json(tok))
                .when(tok == "None", F.lit("null"))
                .when(tok == "True", F.lit("true"))
                .when(tok == "False", F.lit("false"))
                .when(tok == "(", F.lit("["))
                .when(tok == ")", F.lit("]"))
                .otherwise(tok))

    return F.when(text.isNotNull(),
                  F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PY_TOKEN), 0), convert), ""))


# ---------------------------------------------------------------- wrappers

def strip_wrapper(text: Column, prefix: str, suffix: str) -> Column:
    """The text between ``prefix`` and ``suffix``; NULL unless both are present whole."""
    lp, ls = len(prefix), len(suffix)
    whole = text.startswith(prefix) & text.endswith(suffix) & (F.length(text) >= lp + ls)
    return F.when(whole, text.substr(F.lit(lp + 1), F.length(text) - lp - ls))


# A dict-row cursor's printed result of a ``json_agg`` query: the JSON payload
# sits between this prefix and suffix.
ROW_WRAPPER_PREFIX = "[RealDictRow([('json_agg', "
ROW_WRAPPER_SUFFIX = ")])]"
