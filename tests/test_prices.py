"""Test the iterative and matrix-based price analytics against brute-force reference implementations."""

import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import MONDAY, TUESDAY, make_arrow_table, at, make_trade, values
from tests.comparison import assert_matches_reference_sql, run_sql
from tests.made_up_market import generate_ticks
from tickloom.functions.clock import SECOND
from tickloom.functions.prices import is_priced_trade
from tickloom.operators.slices import SLICE
from tickloom.plain_sql import statement
from tickloom.prices import correlation, factor, move_events, queries
from tickloom.schema import TRADE, TRADE_SCHEMA
from tickloom.sources.dataset import Dataset


def _generate_trades() -> list[dict]:
    """Generate edge-case trades, a random walk, a steady uptrend, increasingly large outliers and the maximum price."""
    rng = Random(3)
    random_walk = 10_000 + np.cumsum([rng.randint(-25, 25) for _ in range(300)])
    prices_by_symbol = {
        "WANDER": [Decimal(int(cents)) / 100 for cents in random_walk],
        "CLIMB": [200 + Decimal(step) / 10 for step in range(150)],
        "OUTLIERS": [
            *(10 + Decimal(step) / 100 for step in range(60)),
            *(12 + 4**power for power in range(9)),
        ],
        "LARGEST": [Decimal("999999999999.999999") - step % 30 for step in range(60)]
        + [1],
        "ALONE": [5],
    }
    scenario_trades = [
        make_trade(
            "10:00",
            price,
            TUESDAY,
            symbol=symbol,
            event_tm=at("10:00", TUESDAY) + index // 2 * SECOND,
        )
        for symbol, prices in prices_by_symbol.items()
        for index, price in enumerate(prices)
    ]
    return [
        row
        for row in generate_ticks(rng, TRADE, 200) + scenario_trades
        if row["symbol"] is not None
    ]


TRADES = _generate_trades()


@pytest.fixture
def made_up_folder(tmp_path) -> str:
    pq.write_table(make_arrow_table(TRADES, TRADE_SCHEMA), tmp_path / "trades.parquet")
    return str(tmp_path)


def sessions(trades: list[dict]) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(
        trades, key=lambda row: (row["event_tm"], row["event_seq_nb"], row["trade_pr"])
    ):
        grouped[row["trade_dt"], row["symbol"]].append(row)
    return dict(sorted(grouped.items()))


def reference_price_events(trades: list[dict]) -> list[tuple]:
    events = []
    anchor_price = None
    trades_since_event = 0
    for row in trades:
        price = row["trade_pr"]
        trades_since_event = trades_since_event + 1
        if anchor_price is None or abs(price - anchor_price) * 200 >= anchor_price:
            direction = 0 if anchor_price is None else 1 if price > anchor_price else -1
            events.append(
                (len(events) + 1, row["event_tm"], price, direction, trades_since_event)
            )
            anchor_price, trades_since_event = price, 0
    return events


def reference_clip_outliers(prices: list[Fraction]) -> tuple[int, list[Fraction]]:
    mean = statistics.mean(prices)
    variance = statistics.variance(prices) if len(prices) > 1 else 0
    inliers = [price for price in prices if (price - mean) ** 2 <= 9 * variance]
    if len(inliers) == len(prices):
        return 0, inliers
    passes, inliers = reference_clip_outliers(inliers)
    return passes + 1, inliers


@pytest.mark.usefixtures("either_way")
def test_move_events_match_sequential_reference(spark, made_up_folder):
    priced_trades = [row for row in TRADES if row["trade_pr"] > 0]
    actual_df = queries.price_move_events(spark, made_up_folder)
    expected = [
        (*key, *event)
        for key, session_trades in sessions(priced_trades).items()
        for event in reference_price_events(session_trades)
    ]
    assert values(actual_df, *actual_df.columns) == expected


def test_uptrend_slice_emits_transitions_only_for_leading_trades():
    price_units = range(10_000, 20_000)
    constant_fields = {"symbol": "AAA", "trade_dt": MONDAY, SLICE: 0, "copies": 1}
    transitions = move_events._compute_slice_transitions(
        pa.Table.from_pylist(
            [constant_fields | {"units": units} for units in price_units]
        ),
        Fraction(1, 200),
    )
    assert transitions["units"].to_pylist() == list(range(10_000, 10_102))


@pytest.mark.usefixtures("either_way")
def test_sigma_clipping_matches_exact_arithmetic_reference(spark, made_up_folder):
    clipped_df = queries.clipped_session_price(spark, made_up_folder)
    actual = {(row.trade_dt, row.symbol): row[2:] for row in clipped_df.collect()}
    expected = {}
    for key, session_trades in sessions(TRADES).items():
        passes, inliers = reference_clip_outliers(
            [Fraction(row["trade_pr"]) for row in session_trades]
        )
        mean = pytest.approx(float(statistics.mean(inliers)), rel=1e-12)
        expected[key] = (
            passes,
            len(inliers),
            len(session_trades) - len(inliers),
            mean,
            min(inliers),
            max(inliers),
        )
    assert actual == expected
    assert expected[TUESDAY, "OUTLIERS"][0] > 5


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def priced(spark, folder):
    return Dataset(spark, folder).trades.where(is_priced_trade())


def test_correlated_symbols_and_groups_are_independent_of_block_size(
    priced, folder, monkeypatch
):
    monkeypatch.setattr(correlation, "PERIODS_AT_ONCE", 17)
    assert_matches_reference_sql(
        correlation.find_most_correlated_symbols(priced, block_symbols=6),
        "return_correlation",
        folder,
    )
    assert_matches_reference_sql(
        correlation.linked_groups(priced, block_symbols=6), "comovement_groups", folder
    )


@pytest.mark.parametrize(
    "basis_cells", [factor.BASIS_CELLS, 6_000], ids=["one pass", "iterated"]
)
def test_factor_loadings_match_leading_eigenvector(priced, folder, basis_cells):
    sql = f"SELECT symbol, CAST(period AS VARCHAR) AS period, log_return FROM ({statement('half_hour_returns')})"
    returns = (
        run_sql(sql, folder)
        .to_pandas()
        .pivot(index="symbol", columns="period", values="log_return")
    )
    returns = returns[
        (returns.count(axis=1) >= 10) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0.0)
    unit_vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    eigenvalues, eigenvectors = np.linalg.eigh(unit_vectors @ unit_vectors.T)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())

    actual = factor.compute_factor_loadings(priced, basis_cells).collect()
    assert {row.symbol: row.loading for row in actual} == pytest.approx(
        dict(zip(returns.index, loadings)), abs=1e-7
    )
    assert [row.explained_share for row in actual] == pytest.approx(
        [eigenvalues[-1] / len(returns)] * len(returns)
    )
