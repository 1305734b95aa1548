"""Item lists written as text, as recipe files and batch files carry them.

A valid list text is '[', zero or more comma-separated elements, ']', with optional spaces
between the parts and nothing else. An element is a single- or double-quoted string with
Python escapes, or the bare word None or null (a null item). Both quote styles give the same
result, so Python-printed lists (``['a', "b's"]``) and JSON lists (``["a", null]``) parse alike.

The structure check, the element split and the escapes are all column expressions. Texts without a
backslash take a shorter way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One list element: a quoted string (no raw newline; a backslash escapes the next character,
# a newline included) or a bare null word. Written with possessive quantifiers so that the
# JVM matcher neither backtracks nor recurses per character on long texts.
_SINGLE = r"'[^'\\\n\r]*+(?:\\.[^'\\\n\r]*+)*+'"
_DOUBLE = r'"[^"\\\n\r]*+(?:\\.[^"\\\n\r]*+)*+"'
ELEMENT = rf"(?:{_SINGLE}|{_DOUBLE}|None|null)"
_LIST_BODY = rf"\[ *+(?:{ELEMENT}(?: *+, *+{ELEMENT})*+)? *+\]"

# Java needs \A and \z for absolute ends.
LIST_PATTERN = rf"(?s)\A{_LIST_BODY}\z"
ELEMENT_PATTERN = rf"(?s){ELEMENT}"

NULL_WORDS = ("None", "null")

# A run of plain text or one escape. A broken escape ends after its letter.
_PIECE = r"(?s)\\(?:[0-7]{1,3}|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|N\{[^}]*\}|.)|[^\\]++"
# What a backslash and these characters stand for, as UTF-16 code units; an escaped line end is nothing.
_ONE_CHARACTER = {
    "\\": "005C", "'": "0027", '"': "0022", "a": "0007", "b": "0008", "t": "0009", "n": "000A", "v": "000B", "f": "000C", "r": "000D",
    "\n": "", "\r": "",
}
# Code units in hexadecimal digits, with both halves of every surrogate pair.
_WELL_FORMED = r"\A(?:(?![dD][89a-fA-F])[0-9a-fA-F]{4}|[dD][89abAB]..[dD][c-fC-F]..)*+\z"


def _code_units(code: Column) -> Column:
    """UTF-16 code units of a code point in hexadecimal digits; '?' if there is no such code point."""
    above = code - 0x10000
    pair = F.concat(F.hex(F.shiftright(above, 10) + 0xD800), F.hex(above.bitwiseAND(0x3FF) + 0xDC00))
    return F.when(code < 0x10000, F.lpad(F.hex(code), 4, "0")).when(code <= 0x10FFFF, pair).otherwise("?")


def _piece_units(piece: Column) -> Column:
    """UTF-16 code units of a piece in hexadecimal digits; '?' for an escape that is broken or names no character."""
    kind, rest = piece.substr(2, 1), F.substring(piece, 3, 1 << 30)
    one = F.lit(None).cast("string")
    for character, units in _ONE_CHARACTER.items():
        one = F.when(kind == character, units).otherwise(one)
    named = F.call_function("try_reflect", F.lit("java.lang.Character"), F.lit("codePointOf"), F.regexp_replace(rest, r"[{}]", ""))
    whole = F.hex(F.encode(piece, "UTF-16BE"))
    return (
        F.when(~piece.startswith("\\"), whole)
        .when(kind.isin("x", "u", "U", "N") & (rest == ""), "?")
        .when(kind.isin("x", "u"), F.lpad(rest, 4, "0"))
        .when(kind == "U", _code_units(F.conv(rest, 16, 10).cast("long")))
        .when(kind == "N", _code_units(named.cast("long")))
        .when(kind.between("0", "7"), _code_units(F.conv(F.substring(piece, 2, 3), 8, 10).cast("long")))
        .otherwise(F.coalesce(one, whole))
    )


def _elements(text: Column, content: Callable[[Column], Column]) -> Column:
    """`content` of what stands between the quotes of each element; null for the null words."""
    tokens = F.regexp_extract_all(text, F.lit(ELEMENT_PATTERN), F.lit(0))
    return F.transform(tokens, lambda t: F.when(~t.isin(*NULL_WORDS), content(t.substr(F.lit(2), F.length(t) - 2))))


def _escaped_elements(text: Column) -> Column:
    """The items of a list with escapes, or null if one of them is broken or leaves half a surrogate pair."""
    pieces = lambda quoted: F.regexp_extract_all(quoted, F.lit(_PIECE), F.lit(0))
    units = _elements(text, lambda quoted: F.array_join(F.transform(pieces(quoted), _piece_units), ""))
    broken = F.exists(units, lambda u: F.coalesce(~u.rlike(_WELL_FORMED), F.lit(False)))
    return F.when(~broken, F.transform(units, lambda u: F.decode(F.unhex(u), "UTF-16BE")))


def parse_list_text(text: Column) -> Column:
    """array<string> of the list's items in order (null items kept), or null if invalid."""
    items = F.when(text.contains("\\"), _escaped_elements(text)).otherwise(_elements(text, lambda quoted: quoted))
    return F.when(text.rlike(LIST_PATTERN), items)


def parse_list_text_lenient(text: Column) -> Column:
    """Like parse_list_text, but null or invalid text becomes an empty array."""
    return F.coalesce(parse_list_text(text), F.array().cast("array<string>"))


def drop_null_items(items: Column) -> Column:
    return F.filter(items, lambda x: x.isNotNull())


def starts_with_item(items: Column) -> Column:
    """Non-empty and the first item is non-null; later null items do not matter."""
    return F.coalesce((F.size(items) > 0) & F.get(items, 0).isNotNull(), F.lit(False))
