"""Finding the records that a table refuses, from nothing but failed writes."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.schemas import LINEAGE_COLUMNS

log = logging.getLogger("quayside.streaming")


def record_id() -> Column:
    """A number for each record, the same for all its copies, from where it comes from."""
    return F.xxhash64(*LINEAGE_COLUMNS)


def without(records: DataFrame, refused: list[int]) -> DataFrame:
    return records.where(~record_id().isin(refused)) if refused else records


def refused_record(write: Callable[[DataFrame], None], records: DataFrame) -> int | None:
    """The id of a record without which `records`, whose write has failed, may be stored.

    Every step writes half of the records under suspicion: when that fails a refused record is
    among them, else it is in the other half. So it takes as many writes as the number of
    records has binary digits, about, and the writes halve in size. A last one tries the record
    on its own; None when the table takes it, since then the failure had another cause.
    """

    def bounds(low: int, high: int) -> tuple[int, int]:
        return records.where(record_id().between(low, high)).agg(F.min(record_id()), F.max(record_id())).first()

    def stored(low: int, high: int) -> bool:
        try:
            write(records.where(record_id().between(low, high)))
            return True
        except Exception as exc:
            log.info("records %s to %s failed to write: %s", low, high, exc)
            return False

    low, high = bounds(-(2**63), 2**63 - 1)
    while low is not None and low < high:
        middle = (low + high) // 2
        low, high = bounds(middle + 1, high) if stored(low, middle) else bounds(low, middle)
    return None if low is None or stored(low, high) else low
