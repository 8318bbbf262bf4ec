"""Printable cell values built from a mark's status and note.

All of them are plain Spark expressions, so they stay inside whole-stage codegen.
A NULL note prints like an empty one; the stored records keep the NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode spaces plus the separator
# controls U+001C..U+001F.
_BLANK = r"(?U)^[\s\x{1c}-\x{1f}]*$"
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _text(note: Column) -> Column:
    return F.coalesce(note, F.lit(""))


def is_blank(text: Column) -> Column:
    """NULL, empty, or only white space (Unicode white space included)."""
    return text.isNull() | text.rlike(_BLANK)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, keeping inner white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def summary(status: Column, note: Column) -> Column:
    """`Late "bus"`: status, a space and the quoted note; a NULL note gives `Late ""`."""
    return F.concat(status, F.lit(' "'), _text(note), F.lit('"'))


def status_label(status: Column, note: Column) -> Column:
    """`Late: "bus"`, or just `Late` when the note is NULL or blank. Notes are not trimmed."""
    return F.when(is_blank(note), status).otherwise(
        F.concat(status, F.lit(': "'), note, F.lit('"'))
    )


def absence_cell(note: Column, absent_status: str) -> Column:
    """The note of an absence, or the quoted absent label when the note is NULL or empty.

    Unlike `status_label`, a note of white space is printed as it is.
    """
    return F.when(_text(note) == "", F.lit(f'"{absent_status}"')).otherwise(note)


def normalized_reason(note: Column) -> Column:
    """A note trimmed of surrounding white space and lower-cased; `(none)` when blank."""
    return F.when(is_blank(note), F.lit("(none)")).otherwise(F.lower(strip_space(note)))


def normalized_status(status: Column) -> Column:
    """A status trimmed of surrounding white space and lower-cased (NULL stays NULL)."""
    return F.lower(strip_space(status))


def spreadsheet_text(value: Column) -> Column:
    """`="007"`: keeps leading zeros when a spreadsheet opens the file."""
    return F.concat(F.lit('="'), value, F.lit('"'))
