"""Text expressions: the car ``auto`` field, canonical ids, UUID checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case 8-4-4-4-12 hexadecimal UUID text.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def auto_brand(auto) -> Column:
    """Brand of ``'Brand Model words, colour'``: the text before the first space."""
    return F.substring_index(col_(auto), " ", 1)


def auto_model(auto) -> Column:
    """Model: the part before the first comma, from its first space on, trimmed.

    With no space in that part the whole part is the model, as a substring
    from position 0 gives the whole text.
    """
    head = F.substring_index(col_(auto), ",", 1)
    pos = F.instr(head, " ")
    return F.trim(F.when(pos > 0, head.substr(pos, F.length(head) - pos + 1)).otherwise(head))


def auto_colour(auto) -> Column:
    """Colour: the text after the last comma, trimmed (case kept)."""
    return F.trim(F.substring_index(col_(auto), ",", -1))


def canonical_id(c) -> Column:
    """Identifier trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(col_(c)))


def is_uuid_text(c) -> Column:
    """True when the text is a UUID once trimmed and lower-cased."""
    return canonical_id(c).rlike(UUID_PATTERN)
