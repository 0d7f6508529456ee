"""Expressions over object names and stage paths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(col: Column, pattern: str) -> Column:
    """True when the regular expression matches the whole value.

    Load patterns are anchored at both ends, so ``JC-202401-...zip`` is not
    taken for the NY pattern ``2024[0-9]{2}-citibike-tripdata\\.zip``.
    """
    return col.rlike(f"^(?:{pattern})\\z")


def path_in_stage(name: Column, stage: Column, roots: Mapping[str, str]) -> Column:
    """The object name without its stage's root (null for an unknown stage)."""
    expr = None
    for stage_name, root in roots.items():
        root = f"{root.rstrip('/')}/"
        cond = (stage == F.lit(stage_name)) & name.startswith(root)
        value = F.substring(name, len(root) + 1, 1 << 30)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def last_segment(path: Column) -> Column:
    """The last ``/``-separated segment of a path (the file's own name)."""
    return F.substring_index(path, "/", -1)
