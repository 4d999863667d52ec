"""Ready-made queries of ``(spark, data_dir)`` composed from the operators.

Some queries carry a reference SQL text (a ``.sql`` file beside this package's
modules, written for DuckDB over the same tables registered as views). The
test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference SQL texts of this package, by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
