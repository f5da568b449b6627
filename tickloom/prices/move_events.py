"""Price-based resampling of trades: emit an event whenever the move since the previous event reaches a threshold.

Each event depends on the previous one, so scanning a session is sequential, but it can still be parallelized. For any
incoming anchor price, a slice's first event is one of the new highs or lows set before its price range exceeds twice
the threshold. The slices of a large session therefore first compute, in parallel, the end state for each of those few
candidate trades. Chaining these transitions gives each slice its actual start state, and all slices are then scanned
in parallel.
"""

from bisect import insort
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.prices import price_from_units, price_units
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.slices import SLICE, WHOLE_GROUP_SLICE, find_group_starts
from tickloom.schema import (
    DATE,
    INT,
    LONG,
    SYMBOL_SESSION_KEY,
    TEXT,
    TIME,
    TRADE_ORDER,
    build_schema,
)


class _ScanState(NamedTuple):
    """Scan state: the last event's price (0 before the first), the event count, and the trades since the last event."""

    anchor: int = 0
    events: int = 0
    pending: int = 0


_SLICE_KEY = [*SYMBOL_SESSION_KEY, SLICE]
_SLICE_SCHEMA = build_schema(symbol=TEXT, trade_dt=DATE, **{SLICE: INT})
_STATE_SCHEMA = build_schema(_SLICE_SCHEMA, anchor=LONG, events=LONG, pending=LONG)
_TRANSITION_SCHEMA = build_schema(
    _STATE_SCHEMA, place=LONG, units=LONG, slice_trades=LONG
)
_EVENT_SCHEMA = build_schema(
    _SLICE_SCHEMA,
    event_tm=TIME,
    units=LONG,
    event_nb=LONG,
    direction=LONG,
    trade_count=LONG,
)


def detect_move_events(
    trades: DataFrame, threshold: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Return the first priced trade per symbol and session, then each trade ``threshold`` or more from the last event."""
    projected = trades.select(*SYMBOL_SESSION_KEY, *TRADE_ORDER)
    window = SlicedWindow.fit(projected, keys=SYMBOL_SESSION_KEY, order=TRADE_ORDER)
    with_units = window.numbered(window.count_copies(projected)).withColumn(
        "units", price_units(col("trade_pr"))
    )
    sliced = with_units.drop("trade_pr")
    if window.cuts:
        skewed_slices = sliced.where(col(SLICE) != WHOLE_GROUP_SLICE).groupBy(
            *_SLICE_KEY
        )
        transitions = skewed_slices.applyInArrow(
            lambda table: _compute_slice_transitions(_sort_trades(table), threshold),
            _TRANSITION_SCHEMA,
        )
        start_states = transitions.groupBy(*SYMBOL_SESSION_KEY).applyInArrow(
            lambda table: _resolve_start_states(table, threshold), _STATE_SCHEMA
        )
        with_state = sliced.join(
            window.as_lookup(start_states), _SLICE_KEY, "left"
        ).fillna(0, list(_ScanState._fields))
    else:
        with_state = sliced.withColumns(dict.fromkeys(_ScanState._fields, lit(0)))
    events = window.in_bundles(with_state).applyInArrow(
        lambda table: _scan_events(_sort_trades(table), threshold), _EVENT_SCHEMA
    )
    price = price_from_units(col("units")).alias("trade_pr")
    direction = col("direction").cast(INT)
    return events.select(
        "trade_dt", "symbol", "event_nb", "event_tm", price, direction, "trade_count"
    )


def _sort_trades(table: pa.Table) -> pa.Table:
    return table.sort_by(
        [
            (column, "ascending")
            for column in (*SYMBOL_SESSION_KEY, "event_tm", "event_seq_nb", "units")
        ]
    )


def _min_move_units(anchor: int, threshold: Fraction) -> int:
    """Return the smallest move from ``anchor``, in price units, that triggers an event."""
    return -(-anchor * threshold.numerator // threshold.denominator)


def _annotate_rows(
    table: pa.Table,
    values_by_row: dict[int, tuple[int, ...]],
    column_names: tuple[str, ...],
) -> pa.Table:
    """Select the rows of ``table`` indexed by the keys of ``values_by_row`` and append its values as new columns."""
    result = table.take(pa.array(list(values_by_row), pa.int64()))
    for idx, name in enumerate(column_names):
        result = result.append_column(
            name,
            pa.array([values[idx] for values in values_by_row.values()], pa.int64()),
        )
    return result


def _find_next_outside_range(
    prices: np.ndarray, start: int, low: int, high: int
) -> int:
    """Return the first index at or after ``start`` with a price outside ``[low, high]``, or ``len(prices)`` if none.

    The search uses exponentially growing chunks, so its cost is proportional to the distance scanned.
    """
    chunk_size = 32
    while start < len(prices):
        chunk = prices[start : start + chunk_size]
        is_outside = (chunk < low) | (chunk > high)
        if is_outside[offset := int(is_outside.argmax())]:
            return start + offset
        start = start + chunk_size
        chunk_size = 4 * chunk_size
    return len(prices)


def _scan_events(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Detect the events in a batch of sessions or in a single slice. Each row carries its scan's start state."""
    prices = table["units"].to_numpy()
    trades_before = np.append(0, table["copies"].to_numpy().cumsum())
    group_starts = find_group_starts(table, SYMBOL_SESSION_KEY).tolist()
    events = {}
    states = zip(
        *(table[name].take(group_starts).to_pylist() for name in _ScanState._fields)
    )
    for start, end, (anchor, event_nb, pending) in zip(
        group_starts, [*group_starts[1:], len(table)], states
    ):
        idx = start
        prev_trade_nb = trades_before[start] - pending
        tolerance = _min_move_units(anchor, threshold) - 1
        while (
            idx := _find_next_outside_range(
                prices[:end], idx, anchor - tolerance, anchor + tolerance
            )
        ) < end:
            price = int(prices[idx])
            trade_nb = trades_before[idx] + 1
            event_nb = event_nb + 1
            events[idx] = (
                event_nb,
                0 if anchor == 0 else 1 if price > anchor else -1,
                trade_nb - prev_trade_nb,
            )
            anchor = price
            tolerance = _min_move_units(price, threshold) - 1
            prev_trade_nb = trade_nb
            idx = idx + 1
    return _annotate_rows(
        table.select([*_SLICE_KEY, "event_tm", "units"]),
        events,
        ("event_nb", "direction", "trade_count"),
    )


def _compute_slice_transitions(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute a slice's end state for each trade that could be its first event."""
    prices = table["units"].to_numpy()
    cumulative_trades = table["copies"].to_numpy().cumsum()
    candidates = []
    successors = {}
    active_anchors = []
    idx, low, high, (numerator, denominator) = (
        0,
        int(prices[0]) + 1,
        int(prices[0]),
        threshold.as_integer_ratio(),
    )
    while idx < len(prices):
        price = int(prices[idx])
        for side in (0, -1):
            while (
                active_anchors
                and abs(price - active_anchors[side][0]) >= active_anchors[side][1]
            ):
                successors[active_anchors.pop(side)[2]] = idx
        if (
            high * (denominator - numerator) < low * (denominator + numerator)
            and not low <= price <= high
        ):
            low, high = min(low, price), max(high, price)
            candidates.append(idx)
        insort(active_anchors, (price, _min_move_units(price, threshold), idx))

        # Skip trades that neither trigger an event for an active anchor nor could be the first event.
        floor = active_anchors[-1][0] - active_anchors[-1][1] + 1
        ceiling = active_anchors[0][0] + active_anchors[0][1] - 1
        if high * (denominator - numerator) < low * (denominator + numerator):
            floor = max(floor, low)
            ceiling = min(ceiling, high)
        idx = _find_next_outside_range(prices, idx + 1, floor, ceiling)

    trades_before = np.append(0, cumulative_trades)
    end_states = {
        idx: _ScanState(price, 1, trades_before[-1] - trades_before[idx] - 1)
        for price, _, idx in active_anchors
    }
    for idx in sorted(successors, reverse=True):
        end_state = end_states[successors[idx]]
        end_states[idx] = end_state._replace(events=end_state.events + 1)
    transitions = {
        idx: (*end_states[idx], idx, prices[idx], trades_before[-1])
        for idx in candidates
    }
    return _annotate_rows(
        table.select(_SLICE_KEY),
        transitions,
        (*_ScanState._fields, "place", "units", "slice_trades"),
    )


def _resolve_start_states(transitions: pa.Table, threshold: Fraction) -> pa.Table:
    """Chain one session's transitions to determine the start state of each slice."""
    by_slice = (
        transitions.drop_columns(SYMBOL_SESSION_KEY)
        .to_pandas()
        .sort_values("place")
        .groupby(SLICE)
    )
    state, start_states = _ScanState(), {}
    for _, candidates in by_slice:
        start_states[candidates.index[0]] = state
        triggered = candidates[
            (candidates["units"] - state.anchor).abs()
            >= _min_move_units(state.anchor, threshold)
        ]
        if triggered.empty:
            state = state._replace(
                pending=state.pending + int(candidates["slice_trades"].iloc[0])
            )
        else:
            anchor, event_count, pending = (
                int(triggered[name].iloc[0]) for name in _ScanState._fields
            )
            state = _ScanState(anchor, state.events + event_count, pending)
    return _annotate_rows(
        transitions.select(_SLICE_KEY), start_states, _ScanState._fields
    )
