"""Map the headers of a source table to the columns of its declared schema."""

import logging
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql.types import StructType

from starforge.schemas import ROW_ID, get_accepted_headers

logger = logging.getLogger(__name__)


def match_headers(
    table: str, schema: StructType, headers: Sequence[str]
) -> dict[str, list[str]]:
    """Map each column to its source headers, in priority order. Declared columns come first.

    A declared column with no matching header maps to an empty list and is logged as missing.
    ``row_id`` is derived from row order, so it also maps to an empty list but is not logged.
    """
    header_map = {
        name: [
            header
            for header in get_accepted_headers(name)
            if header in headers and name != ROW_ID
        ]
        for name in schema.names
    }
    warn_missing_columns(
        table,
        [
            name
            for name, matches in header_map.items()
            if not matches and name != ROW_ID
        ],
    )
    matched_headers = set(chain.from_iterable(header_map.values()))
    extra_headers = [header for header in headers if header not in matched_headers]
    extra_names = deduplicate_column_names(extra_headers, taken=[ROW_ID, *header_map])
    return header_map | {
        name: [header] for name, header in zip(extra_names, extra_headers, strict=True)
    }


def deduplicate_column_names(
    headers: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Return a unique column name for each header, avoiding the names in ``taken``.

    Spark column names are case-insensitive, so ``Note`` after ``note`` becomes ``Note#2``.
    """
    names = []
    used_names = {name.lower() for name in taken}
    for header in headers:
        candidates = chain([header], (f"{header}#{suffix}" for suffix in count(2)))
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
    return names


def warn_missing_columns(table: str, columns: Sequence[str]) -> None:
    """Warn about declared columns missing from the source, as cleaning may then drop every row."""
    if columns:
        logger.warning(
            "%s lacks these columns, which read as null: %s", table, ", ".join(columns)
        )
