"""Readers for the domain tables.

Every table is one Parquet dataset named ``<base_dir>/<table>.parquet``. The
readers only declare the scan; Catalyst prunes columns and pushes filters
into it, so callers should select what they need as early as they can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Domain tables with their update-time column (used by freshness checks).
UPDATE_COLUMNS = {
    "company_info": "updated_at",
    "supplier_firms": "updated_at",
    "supply_links": "updated_at",
    "statements": "ingested_at",
    "earnings_calls": "call_date",
    "daily_prices": "ingested_at",
    "stream_messages": "received_at",
    "news_items": "fetched_at",
    "filings": "fetched_at",
    "feature_log": "written_at",
    "predictions": "prediction_ts",
    "api_requests": "requested_at",
}

TABLES = (*UPDATE_COLUMNS, "supplier_edges", "prediction_factors", "operations_log", "vendor_payloads")

# Amount columns of a financial statement, in table order.
STATEMENT_AMOUNTS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
    "total_assets",
    "current_assets",
    "total_liabilities",
    "current_liabilities",
    "inventory",
    "accounts_payable",
    "cash_and_equivalents",
    "total_debt",
    "shares_outstanding",
    "stock_price",
    "market_cap",
    "operating_cash_flow",
)


def table_path(base_dir: str, name: str) -> str:
    """The Parquet dataset of a table in a folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Scan one table; ``columns`` narrows the read schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several tables by name."""
    return {n: read_table(spark, base_dir, n) for n in names}


def companies_created_between(
    spark: SparkSession,
    base_dir: str,
    start: str = "2000-01-01",
    end: str = "2024-06-30",
) -> DataFrame:
    """Companies created between two dates (inclusive), in no particular order.

    Name and sector are trimmed of surrounding blanks. The range is applied
    to the creation timestamp itself (from the start day's midnight to
    before the day after the end), so it reaches the Parquet scan.
    """
    companies = read_table(spark, base_dir, "company_info")
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return companies.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)).select(
        "company_id",
        F.trim("name").alias("name"),
        F.trim("sector").alias("sector"),
        "industry",
        "market_cap",
        "active",
        "created_at",
    )


def companies_in_range(
    spark: SparkSession,
    base_dir: str,
    start: str = "2000-01-01",
    end: str = "2024-06-30",
) -> DataFrame:
    """Companies created between two dates (inclusive), ordered by ticker."""
    return companies_created_between(spark, base_dir, start, end).orderBy("company_id")


COMPANY_RANGE_SCAN_SQL = """
SELECT company_id, trim(name) AS name, trim(sector) AS sector, industry, market_cap, active, created_at
FROM company_info
WHERE CAST(created_at AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2024-06-30'
ORDER BY company_id
"""


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table in parallel ranges of a numeric column.

    Each of ``num_partitions`` tasks reads one slice of
    ``partition_column`` between the bounds, so a large table is never
    pulled through one connection. Needs the database's JDBC driver on the
    classpath.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def company_lookup(spark: SparkSession, base_dir: str, company_id: str) -> DataFrame:
    """Attributes of one company (a pushed-down point filter)."""
    return read_table(spark, base_dir, "company_info").where(F.col("company_id") == company_id)


def monitored_companies(spark: SparkSession, base_dir: str, limit: int = 50, active_only: bool = True) -> DataFrame:
    """The first ``limit`` distinct tickers in order, the set a monitoring job walks."""
    companies = read_table(spark, base_dir, "company_info", ["company_id", "active"])
    if active_only:
        companies = companies.where(F.col("active"))
    return companies.select("company_id").distinct().orderBy("company_id").limit(limit)


def read_range(
    spark: SparkSession,
    base_dir: str,
    name: str,
    column: str,
    start: str | None = None,
    end: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Scan a table limited to ``start <= column <= end`` (either bound optional).

    The bounds are typed like the column, so the range is pushed into the
    Parquet scan and skips row groups by their min/max statistics.
    """
    df = read_table(spark, base_dir, name, columns)
    kind = df.schema[column].dataType.simpleString()
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast(kind))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end).cast(kind))
    return df
