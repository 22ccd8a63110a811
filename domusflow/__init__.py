"""domusflow: a Spark pipeline that turns a raw feed of property listings into
a cleaned silver table, a star schema, data-quality reports and market reports.

The layers are
  bronze  - records as received (``listing_raw`` plus parsed export lines),
  silver  - one cleaned, imputed row per listing id,
  gold    - dimensions with surrogate keys and one fact row per listing.

Every transformation is a DataFrame -> DataFrame function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"


def build_id() -> str:
    """The library version plus a digest of its own code and SQL files, so a
    stored build is reused only by the code that produced it."""
    import hashlib
    from pathlib import Path

    digest = hashlib.sha1(__version__.encode())
    root = Path(__file__).parent
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(str(path.relative_to(root)).encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()
