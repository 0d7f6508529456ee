"""Column expressions for the CSV dialect of the staged files.

The dialect: fields are separated by commas. A field whose first character is
a double quote is quoted: up to its closing quote, commas and line breaks are
literal and ``""`` stands for one quote; characters after the closing quote
up to the next comma are kept as they are. A quote anywhere else is an
ordinary character. The tokens ``NULL``, ``\\N`` and the empty string read as
null; nothing is trimmed or case-folded.

All expressions are built-in Spark functions, so they run inside the JVM. The
regular expressions use possessive quantifiers: they match the dialect
deterministically, in linear time and without deep recursion on long values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inside a quoted field: runs of non-quotes and escaped quote pairs.
_Q_BODY = r'(?:[^"]++|"")*+'
# A quoted field with its closing quote, plus anything up to the next comma.
_Q_CLOSED = rf'"{_Q_BODY}"[^,]*+'
# A bare field: it does not start with a quote.
_BARE = r'[^,"][^,]*+'
_FIELD = rf"(?:{_Q_CLOSED}|{_BARE}|)"

# A line read from the start of a record ends inside an unclosed quoted field.
ENDS_INSIDE_FROM_START = rf'^(?:{_FIELD},)*+"{_Q_BODY}\z'
# A line read from inside a quoted field is still inside it at its end.
ENDS_INSIDE_FROM_INSIDE = rf'^{_Q_BODY}(?:"[^,]*+,(?:{_FIELD},)*+"{_Q_BODY})?\z'
# One raw token per field: a quoted field (closed or running to the end of the
# record) or a bare one. It is matched on the record with a comma put before it.
FIELD_TOKEN = rf',("{_Q_BODY}(?:"[^,]*+)?|[^,]*+)'

_QUOTED_BODY = rf'^"({_Q_BODY})'
_QUOTED_TAIL = rf'(?s)^"{_Q_BODY}"(.*)$'

# Field values that read as null.
NULL_TOKENS = ("NULL", "\\N", "")


def decoded_text(line: Column) -> Column:
    """Bytes of one physical line as text: invalid UTF-8 bytes become U+FFFD
    and one trailing carriage return is dropped."""
    text = F.make_valid_utf8(line.cast("string"))
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def has_quote(text: Column) -> Column:
    return F.instr(text, '"') > 0


def ends_inside(text: Column, from_inside: bool) -> Column:
    """Whether a line leaves the record inside a quoted field.

    A line without quotes keeps whatever state it started in, so the regular
    expression only runs on lines that contain a quote.
    """
    pattern = ENDS_INSIDE_FROM_INSIDE if from_inside else ENDS_INSIDE_FROM_START
    default = F.lit(from_inside)
    return F.when(has_quote(text), text.rlike(pattern)).otherwise(default)


def unquote(token: Column) -> Column:
    """The value of one raw token: quotes removed and ``""`` unescaped.

    A token that is just a quoted value (it ends with its closing quote and
    holds only doubled quotes inside) is unquoted with plain string functions;
    only the rare other shapes (text after the closing quote, an unclosed
    quote) go through the regular expressions.
    """
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    simple = (
        (F.length(token) >= 2)
        & token.endswith('"')
        & (F.instr(F.replace(inner, F.lit('""'), F.lit("")), '"') == 0)
    )
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(token, _QUOTED_TAIL, 1)
    return (
        F.when(~token.startswith('"'), token)
        .when(simple, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(F.concat(body, tail))
    )


def split_record(record: Column) -> Column:
    """The field values of a record, as an array of strings.

    Records without quotes split on commas directly; the others go through
    the tokenizer and :func:`unquote`.
    """
    plain = F.split(record, ",", -1)
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_TOKEN), 1)
    quoted = F.transform(tokens, unquote)
    return F.when(has_quote(record), quoted).otherwise(plain)


def null_if_tokens(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the value is exactly one of the null tokens."""
    return F.when(~value.isin(list(tokens)), value)
