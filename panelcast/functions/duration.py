"""Cleaning of free-text durations (``15``, ``0:15``, ``PT15M``, ``900s``, ``0.25h`` ...) into minutes.

A single native Column expression: regex matches and captures run inside whole-stage codegen,
with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes per unit. Whole hours, minutes and seconds may follow each other; a decimal has one unit.
PARTS = [("h|hour|hours", 60.0), ("m|min|minute|minutes", 1.0), ("s|sec|second|seconds", 1 / 60)]
DECIMAL_UNITS = {"s": 1 / 60, "m": 1.0, "min": 1.0, "mins": 1.0, "minute": 1.0, "minutes": 1.0,
                 "h": 60.0, "hour": 60.0, "hours": 60.0, "d": 1440.0}

CLOCK = "^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
WHOLE_PARTS = "^(pt)? *" + " *".join(f"(([0-9]+) *({names}))?" for names, _ in PARTS) + "$"
DECIMAL = f"^([0-9]+(?:[.][0-9]+)?) *({'|'.join(DECIMAL_UNITS)})$"
NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _part(text: Column, pattern: str, group: int) -> Column:
    """A captured number; 0 where the text lacks it."""
    return F.coalesce(F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("double"), F.lit(0.0))


def duration_minutes(text: Column) -> Column:
    """Minutes from a duration text: a clock time, whole parts with units, a decimal with a unit or a
    plain number, whichever fits the whole text first. Anything else is null."""
    s = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    clock = 60 * _part(s, CLOCK, 1) + _part(s, CLOCK, 2) + _part(s, CLOCK, 4) / 60
    parts = sum(minutes * _part(s, WHOLE_PARTS, 3 + 3 * i) for i, (_, minutes) in enumerate(PARTS))
    factor = F.create_map(*[F.lit(x) for pair in DECIMAL_UNITS.items() for x in pair])[F.regexp_extract(s, DECIMAL, 2)]
    return (F.when(s.rlike(CLOCK), clock)
            .when(s.rlike(WHOLE_PARTS) & s.rlike("[0-9]"), parts)
            .when(s.rlike(DECIMAL), _part(s, DECIMAL, 1) * factor)
            .when(s.rlike(NUMBER), s.cast("double")))
