"""The stock stream's per-branch state in Spark's state store, and its micro-batch update logic.

Input rows follow ``MOVEMENT_SCHEMA`` and contain no nulls: ``day`` is days since the Unix epoch,
``parcel`` is in hundredths of a card, and ``is_report`` marks a request, submitted at ``filed``,
that reports a stock level. Movements are packed by branch (``PACKED_MOVEMENTS_SCHEMA``) before the
state update, because Spark converts every column separately for each grouping key.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming.state import GroupState

MOVEMENT_SCHEMA = (
    "vsp string, day int, parcel long, sales long,"
    " is_report boolean, filed long, id string, reported long"
)
PACKED_MOVEMENTS_SCHEMA = "vsp string, movements binary"
STATE_SCHEMA = (
    "report_day int, filed long, id string, reported long,"
    " days array<int>, sales array<long>, parcel_days array<int>, parcels array<long>"
)
STOCK_SCHEMA = "vsp string, hundredths long, last_day int, report_day int"

_GROUP_KEYS = ["vsp", "day", "parcel"]
_REPORT_COLUMNS = ["is_report", "filed", "id", "reported"]
_STOCK_COLUMNS = pd.Index(["vsp", "hundredths", "last_day", "report_day"], dtype=object)
_BATCHES_PER_PACK = 50


@dataclass
class BranchStockState:
    """A branch's latest report ``(day, filed, id, stock)``, and its movements from that day on.

    A late-arriving row changes every balance after its date, so a running total is not enough.
    Movements before the latest report no longer affect the balance and can be evicted.
    """

    report: tuple[int, int, str, int] | None = None
    sales: dict[int, int] = field(default_factory=dict)
    parcels: set[tuple[int, int]] = field(default_factory=set)

    @classmethod
    def from_state(cls, state: tuple) -> BranchStockState:
        *report_fields, days, sales, parcel_days, parcels = state
        report = None if report_fields[0] is None else tuple(report_fields)
        return cls(report, dict(zip(days, sales)), set(zip(parcel_days, parcels)))

    def to_state(self) -> tuple:
        parcel_days, parcels = (
            [parcel[index] for parcel in self.parcels] for index in (0, 1)
        )
        report = self.report or (None,) * 4
        return (
            *report,
            list(self.sales),
            list(self.sales.values()),
            parcel_days,
            parcels,
        )

    def add(self, payload: bytes) -> None:
        """Merge one payload produced by ``pack_movements`` into the state."""
        report_json, _, movement_bytes = payload.partition(b"\n")
        if report_json and (report := tuple(json.loads(report_json))) > (
            self.report or ()
        ):
            self.report, report_day = report, report[0]
            self.sales = {
                day: sold for day, sold in self.sales.items() if day >= report_day
            }
            self.parcels = {
                parcel for parcel in self.parcels if parcel[0] >= report_day
            }
        for day, parcel, sales in struct.iter_unpack("<3q", movement_bytes):
            if not self.report or day >= self.report[0]:
                self.sales[day] = self.sales.get(day, 0) + sales
                if parcel:
                    self.parcels.add((day, parcel))

    def hundredths(self) -> int:
        """Compute the closing stock in hundredths of a card.

        For each day, subtract sales (or reset to the reported stock on the report day), then add
        deliveries. The balance is floored at zero after each step.
        """
        received, stock = dict.fromkeys(self.sales, 0), 0
        for day, parcel in self.parcels:
            received[day] += parcel
        for day, sold in sorted(self.sales.items()):
            is_report_day = self.report and day == self.report[0]
            stock = max(
                100 * self.report[-1] if is_report_day else stock - 100 * sold, 0
            )
            stock = max(stock + received[day], 0)
        return stock


def preaggregate_movements(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch by branch, day and parcel to reduce shuffle for skewed branches."""
    for batch in batches:
        table = pa.table(batch)
        reports = table.filter(table["is_report"]).sort_by(
            [(name, "ascending") for name in _REPORT_COLUMNS]
        )
        ordered = pa.concat_tables(
            [table.filter(pc.invert(table["is_report"])), reports]
        )
        groups = ordered.group_by(_GROUP_KEYS, use_threads=False)
        aggregated = groups.aggregate(
            [("sales", "sum"), *((name, "last") for name in _REPORT_COLUMNS)]
        )
        yield from aggregated.rename_columns(batch.column_names).to_batches()


def pack_movements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of batches into one ``PACKED_MOVEMENTS_SCHEMA`` row per branch.

    The payload is the branch's latest report, if any, as a line of JSON, followed by its movements
    as ``(day, parcel, sales)`` triples of 64-bit integers.
    """
    for chunk in batched(preaggregate_movements(batches), _BATCHES_PER_PACK):
        table = pa.Table.from_batches(chunk)
        report_fields = ["day", "filed", "id", "reported"]
        reports = table.filter(table["is_report"]).sort_by(
            [(name, "ascending") for name in report_fields]
        )
        report_tuples = zip(*(reports[name].to_pylist() for name in report_fields))
        latest_reports = dict(zip(reports["vsp"].to_pylist(), report_tuples))

        branches = table["vsp"].combine_chunks().dictionary_encode()
        branch_indices = branches.indices.to_numpy()
        movements = np.column_stack(
            [table[name].to_numpy() for name in ("day", "parcel", "sales")]
        )
        movements = movements.astype("<i8", copy=False)[
            np.argsort(branch_indices, kind="stable")
        ]
        branch_ranges = pairwise([0, *np.bincount(branch_indices).cumsum().tolist()])
        payloads = [
            f"{json.dumps(latest_reports[vsp]) if vsp in latest_reports else ''}\n".encode()
            + movements[start:stop].tobytes()
            for vsp, (start, stop) in zip(
                branches.dictionary.to_pylist(), branch_ranges
            )
        ]
        yield pa.record_batch(
            {"vsp": branches.dictionary, "movements": pa.array(payloads, "binary")}
        )


def update_branch(
    key: tuple[str], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply new movements to a branch's state and yield its ``STOCK_SCHEMA`` row.

    The stock is null if it overflows a signed 64-bit integer.
    """
    branch = (
        BranchStockState.from_state(state.get) if state.exists else BranchStockState()
    )
    for pdf in arrivals:
        for _, payload in pdf.to_numpy(object).tolist():
            branch.add(payload)
    state.update(branch.to_state())
    hundredths = branch.hundredths()
    stock = hundredths if hundredths < 2**63 else None
    result = np.array(
        [[*key, stock, max(branch.sales), branch.report and branch.report[0]]], object
    )
    yield pd.DataFrame(result, columns=_STOCK_COLUMNS, dtype=object, copy=False)
