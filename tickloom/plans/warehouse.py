"""Warehouse tables shared by the batch jobs."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import SparkSession

from tickloom.schema import (
    AVERAGE,
    DATE,
    EVENT_KEY,
    INT,
    LONG,
    MOVEMENT,
    PRICE,
    QUOTE_SCHEMA,
    QUOTE_VALUES,
    TEXT,
    TICK_SCHEMA,
    TIME,
    TRADE_SCHEMA,
    build_schema,
)
from tickloom.sources.job_status import JobStatus
from tickloom.sources.table import ParquetTable

# Staged ticks include lineage columns. Only bad records (type B) populate raw_line and reject_reason.
STAGED_SCHEMA = build_schema(
    TICK_SCHEMA,
    source=TEXT,
    file_uri=TEXT,
    root_depth=INT,
    raw_line=TEXT,
    reject_reason=TEXT,
)
QUARANTINE_SCHEMA = build_schema(
    source=TEXT, file_path=TEXT, raw_line=TEXT, reject_reason=TEXT
)
CLOSE_SCHEMA = build_schema(
    trade_dt=DATE, symbol=TEXT, close_tm=TIME, window_trades=LONG, close_pr=AVERAGE
)

# The schema of the stored analytics table, followed by the subset of columns used in reports.
PUBLISHED_SCHEMA = build_schema(
    (TICK_SCHEMA[name] for name in (*EVENT_KEY, *QUOTE_VALUES)),
    last_trade_pr=PRICE,
    last_mov_avg_pr=AVERAGE,
    bid_pr_mv=MOVEMENT,
    ask_pr_mv=MOVEMENT,
)
ANALYTICS_SCHEMA = build_schema(
    PUBLISHED_SCHEMA[name]
    for name in (
        "trade_dt",
        "event_tm",
        "symbol",
        "event_seq_nb",
        *PUBLISHED_SCHEMA.names[len(EVENT_KEY) :],
    )
)

JOB_PREFIX = "analytical_etl_"


def job_id(session: date) -> str:
    """Return the job status key for a trading session's analytics job."""
    return f"{JOB_PREFIX}{session.isoformat()}"


@dataclass(frozen=True)
class Warehouse:
    """The batch jobs' tables. Use :meth:`at` for the default layout and ``dataclasses.replace`` to override a table."""

    spark: SparkSession
    ticks: ParquetTable
    quarantine: ParquetTable
    trades: ParquetTable
    quotes: ParquetTable
    closes: ParquetTable
    analytics: ParquetTable
    job_status: JobStatus

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse with each table at ``<root>/<name>``. ``root`` can be any URI that Spark can access."""
        quarantine_schema = build_schema(QUARANTINE_SCHEMA, delivery=TEXT)
        return cls(
            spark,
            ticks=ParquetTable(
                spark,
                f"{root}/ticks",
                STAGED_SCHEMA,
                partition_by=("rec_type",),
                rebalance=False,
            ),
            quarantine=ParquetTable(
                spark,
                f"{root}/quarantine",
                quarantine_schema,
                partition_by=("delivery",),
                rebalance=False,
            ),
            trades=ParquetTable(spark, f"{root}/trades", TRADE_SCHEMA),
            quotes=ParquetTable(spark, f"{root}/quotes", QUOTE_SCHEMA),
            closes=ParquetTable(
                spark, f"{root}/closes", build_schema(CLOSE_SCHEMA, fingerprint=LONG)
            ),
            analytics=ParquetTable(
                spark, f"{root}/analytics", PUBLISHED_SCHEMA, order_by=("event_tm",)
            ),
            job_status=JobStatus(spark, f"{root}/job_status"),
        )

    def recover(self) -> None:
        """Complete any interrupted merge so that downstream jobs do not read partially written trades or quotes."""
        self.trades.recover()
        self.quotes.recover()

    def create_views(self) -> None:
        """Register the current contents of each table as a temporary view named after its field."""
        for field in fields(self):
            if field.name != "spark":
                getattr(self, field.name).read().createOrReplaceTempView(field.name)
