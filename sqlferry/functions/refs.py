"""Dataset references of the form ``domain:dataset``.

A reference is trimmed of surrounding white space and must split on ``:`` into
exactly two non-empty parts, neither containing ``/`` nor equal to ``.`` or
``..``.  The same rule exists twice: as plain Python for job arguments and as a
column expression for tables of recorded runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware, as Python's str.strip removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


class InvalidDatasetRef(ValueError):
    """Raised when a dataset reference does not name exactly one dataset."""


@dataclass(frozen=True)
class DatasetRef:
    domain: str
    dataset: str

    @property
    def prefix(self) -> str:
        """Key prefix of the dataset's files, ``domain/dataset/``."""
        return f"{self.domain}/{self.dataset}/"

    def __str__(self) -> str:
        return f"{self.domain}:{self.dataset}"


def _part_ok(part: str) -> bool:
    return part != "" and "/" not in part and part not in (".", "..")


def parse_dataset_ref(ref: str | None) -> DatasetRef:
    """Parse and validate one reference; raise :class:`InvalidDatasetRef`."""
    if ref is None:
        raise InvalidDatasetRef("dataset reference is missing")
    parts = ref.strip().split(":")
    if len(parts) != 2 or not all(_part_ok(p) for p in parts):
        raise InvalidDatasetRef(
            f"dataset reference {ref!r} must look like 'domain:dataset'"
        )
    return DatasetRef(parts[0], parts[1])


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (not only ASCII blanks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _part_valid(part: Column) -> Column:
    return (part != "") & ~part.contains("/") & ~part.isin(".", "..")


def ref_struct(ref: Column) -> Column:
    """Struct ``(valid, domain, dataset, ref)`` for a raw reference column.

    ``domain``, ``dataset`` and ``ref`` (the trimmed ``domain:dataset``) are NULL
    when the reference is invalid; ``valid`` is never NULL.
    """
    trimmed = strip(ref)
    parts = F.split(trimmed, ":", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    valid = F.coalesce(
        (F.size(parts) == 2) & _part_valid(first) & _part_valid(second), F.lit(False)
    )
    return F.struct(
        valid.alias("valid"),
        F.when(valid, first).alias("domain"),
        F.when(valid, second).alias("dataset"),
        F.when(valid, trimmed).alias("ref"),
    )
