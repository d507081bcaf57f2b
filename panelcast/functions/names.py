"""Column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn each run outside ``[a-z0-9]`` into ``_`` and strip outer ``_``.

    >>> normalize_name(" Wait Time (2H) ")
    'wait_time_2h'
    """
    return _NON_ALNUM.sub("_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; two columns mapping to one name is an error."""
    new = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if not n:
            raise ValueError(f"column {old!r} normalises to an empty name")
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)
