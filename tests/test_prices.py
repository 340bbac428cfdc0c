import random
from datetime import date, timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pharmalake.pricing.history import last_prices, price_history
from pharmalake.pricing.updates import PRICE_PERIODS, apply_release, read_history
from pharmalake.quality.statements import complete, render_statement
from pharmalake.sources.landed import nadac
from pharmalake.storage.warehouse import Warehouse
from tests.builders import table
from tests.comparison import to_multiset, describe_differences, collect_multiset

PRICE_COLUMNS = (
    "ndc ndc_description nadac_per_unit pricing_unit effective_date as_of_date"
)
WEEKS = [date(2024, 1, 3) + timedelta(weeks=week) for week in range(7)]


@pytest.fixture(scope="module")
def tangled_prices(spark) -> DataFrame:
    """Generate low-cardinality synthetic prices so that ties, nulls, zeros and out-of-order dates are common."""
    rng = random.Random(11)
    column_choices = (
        "AB",
        [None, *map(Decimal, "012")],
        [None, "EA", "ML"],
        WEEKS[:3],
        [None, *WEEKS[:4]],
    )
    rows = [
        (str(ndc), *map(rng.choice, column_choices))
        for ndc in range(400)
        for _ in range(1 + ndc % 12)
    ]
    return table(spark, nadac, PRICE_COLUMNS, *rows)


def run_duckdb_query(sql: str, prices: DataFrame) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    connection.register("nadac", prices.toArrow())
    return connection.sql(sql)


def test_price_increase_closes_previous_period(spark, lake):
    rows = [
        ("1", "A", Decimal(1), "EA", WEEKS[0], WEEKS[0]),
        ("1", "B", Decimal("1.5"), "EA", WEEKS[5], WEEKS[6]),
    ]
    history = lake.use(nadac, table(spark, nadac, PRICE_COLUMNS, *rows)).get(
        price_history
    )
    assert collect_multiset(
        history.select(
            "nadac_description", "end_date", "percent_change", "is_from_current_release"
        )
    ) == to_multiset(
        [("B", date(2024, 2, 6), None, False), ("B", date(2024, 2, 20), 0.5, True)]
    )


def test_history_and_last_prices_match_reference_sql_with_ties(lake, tangled_prices):
    lake.use(nadac, tangled_prices)
    assert not describe_differences(
        lake.get(price_history),
        run_duckdb_query(render_statement("price_history"), tangled_prices),
    )
    last_prices_df = lake.get(last_prices)
    last_prices_sql = complete(
        f"SELECT {', '.join(last_prices_df.columns)} FROM price_history WHERE is_last_price"
    )
    assert not describe_differences(
        last_prices_df, run_duckdb_query(last_prices_sql, tangled_prices)
    )


def test_apply_release_handles_late_and_duplicate_releases(lake, tangled_prices):
    applied_weeks = []
    for week in (WEEKS[0], WEEKS[2], WEEKS[1], WEEKS[3], WEEKS[3]):
        applied_weeks.append(week)
        history = apply_release(
            lake.warehouse, tangled_prices.filter(col("as_of_date") == week)
        )
        applied_prices = tangled_prices.filter(col("as_of_date").isin(applied_weeks))
        assert not describe_differences(
            history, run_duckdb_query(render_statement("price_history"), applied_prices)
        )
    assert len(lake.warehouse.paths(PRICE_PERIODS.table)) == 4


def test_apply_release_writes_only_affected_ndcs(spark, lake, tangled_prices):
    apply_release(lake.warehouse, tangled_prices)
    release = table(
        spark, nadac, PRICE_COLUMNS, ("7", "A", Decimal(9), "EA", WEEKS[5], WEEKS[6])
    )
    history = apply_release(lake.warehouse, release)
    assert not describe_differences(
        history,
        run_duckdb_query(
            render_statement("price_history"), tangled_prices.union(release)
        ),
    )
    assert {
        row.ndc
        for row in spark.read.parquet(
            lake.warehouse.paths(PRICE_PERIODS.table)[0]
        ).collect()
    } == {"7"}


def test_next_release_recovers_interrupted_update(lake, tangled_prices, monkeypatch):
    initial_history = collect_multiset(
        apply_release(
            lake.warehouse, tangled_prices.filter(col("as_of_date") < WEEKS[2])
        )
    )
    original_append = Warehouse.append

    def fail_on_history_append(warehouse, name, *args):
        if name == PRICE_PERIODS.table:
            raise RuntimeError("stopped")
        return original_append(warehouse, name, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "append", fail_on_history_append)
        apply_release(
            lake.warehouse, tangled_prices.filter(col("as_of_date") == WEEKS[2])
        )
    assert collect_multiset(read_history(lake.warehouse)) == initial_history

    history = apply_release(
        lake.warehouse, tangled_prices.filter(col("as_of_date") == WEEKS[3])
    )
    assert not describe_differences(
        history, run_duckdb_query(render_statement("price_history"), tangled_prices)
    )
