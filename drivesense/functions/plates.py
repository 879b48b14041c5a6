"""Registration numbers from OCR text, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plate line: starts with an ASCII letter or digit, has at least one more
# character of any kind, and ends with four ASCII digits. (?s) lets '.' match
# any character; \z anchors at the very end, so a trailing '\r' fails.
PLATE_LINE_PATTERN = r"(?s)^[A-Za-z0-9].+[0-9]{4}\z"

OCR_TEXT_PATH = "$.responses[0].fullTextAnnotation.text"


def ocr_text(response: Column) -> Column:
    """The detected text of a stored text-detection reply, or null.

    Null when the reply is null or not valid JSON, has no such path, or holds a
    non-string there. The parser stops after the first value, so a reply counts
    as valid only if it is the one element of an array and a value in an object
    when put into each; text after the value breaks one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), response, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"r":'), response, F.lit("}")))
    alone = named.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    value = F.variant_get(listed, "$[0]" + OCR_TEXT_PATH[1:], "variant")
    return F.when(alone & (F.schema_of_variant(value) == F.lit("STRING")), value.cast("string"))


def plate_text(text: Column) -> Column:
    """The last line of ``text`` (split on line feed) that looks like a plate."""
    lines = F.split(text, "\n", -1)
    matching = F.filter(lines, lambda ln: ln.rlike(PLATE_LINE_PATTERN))
    return F.try_element_at(matching, F.lit(-1))


def vehicle_num(plate: Column) -> Column:
    """The plate with every space (U+0020) removed."""
    return F.replace(plate, F.lit(" "), F.lit(""))


def reg_state(vnum: Column) -> Column:
    """First two characters of the registration."""
    return F.substring(vnum, 1, 2)


def reg_num(vnum: Column) -> Column:
    """Last four characters of the registration."""
    return F.right(vnum, F.lit(4))
