"""Reference SQL of the report queries, one ``<query>.sql`` file each.

Each file states, over the layer's tables registered as views under their
own names, what the query of the same name returns. Files that start with
``OVER_SILVER`` build on the definitions in ``silver_tables.txt``. The tests run both and
compare the results.
"""

from __future__ import annotations

from importlib import resources


OVER_SILVER = "-- over the silver tables"


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    out, folder = {}, resources.files(__name__)
    silver = folder.joinpath("silver_tables.txt").read_text()
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            text = entry.read_text()
            out[entry.name[: -len(".sql")]] = silver + text if text.startswith(OVER_SILVER) else text
    return dict(sorted(out.items()))
