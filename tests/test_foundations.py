"""Numeric and date helpers, date spines, sources and scratch folders."""

from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, trunc

from subtide.functions.dates import month_date, month_number, utc_date
from subtide.functions.numeric import percent, safe_divide, round_half_up
from subtide.operators.calendar.spines import day_spine, month_spine
from subtide.operators.staging.views import stage_support_tickets
from subtide.runtime import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    create_literal_df,
)
from subtide.sources import files
from subtide.sources.crm import read_table
from subtide.sources.schemas import SUPPORT_TICKETS
from subtide.sources.target import Target
from tests.support import assert_results_equal, get_physical_plan, collect_sorted_rows
from tests.tables import make_arrow_table, make_source_df


def test_rounds_half_away_from_zero_despite_float_error(spark):
    values = [
        0.285,
        -0.285,
        1.005,
        (3.45 + 3.46) / 2,
        3.4549999999999996,
        3.454999,
        1e300,
        None,
    ]
    result = (
        spark.range(1)
        .select(*[round_half_up(lit(value).cast("double"), 2) for value in values])
        .first()
    )
    assert list(result) == [0.29, -0.29, 1.01, 3.46, 3.46, 3.45, 1e300, None]


def test_division_by_zero_is_null(spark):
    result_df = spark.range(1).select(
        safe_divide(lit(1), "id"), percent(lit(1), "id"), percent(lit(57), lit(200))
    )
    assert list(result_df.first()) == [None, None, 28.5]


def test_month_numbers_round_trip_before_and_after_1970(spark):
    days_df = create_literal_df(
        spark,
        [(date(1969, 12, 31),), (date(2024, 2, 29),), (date(9999, 12, 31),)],
        "day date",
    )
    assert collect_sorted_rows(
        days_df.select(month_date(month_number("day")))
    ) == collect_sorted_rows(days_df.select(trunc("day", "month")))


@pytest.mark.parametrize(
    "time",
    ["2024-03-10T02:30:00.000001", "2024-11-03T01:30:00", "1969-12-31T23:59:59.999999"],
)
def test_ticket_timestamps_are_utc_across_dst_transitions(spark, time):
    staged_df = stage_support_tickets(
        make_source_df(spark, "support_tickets", [{"submitted_at": time}])
    )
    timestamp = datetime.fromisoformat(time)
    assert collect_sorted_rows(
        staged_df.select("submitted_at", utc_date("submitted_at"))
    ) == [(timestamp, timestamp.date())]


def test_staging_reuses_cached_input(spark):
    tickets_df = make_source_df(spark, "support_tickets", [{"ticket_id": "T1"}]).cache()
    assert "InMemoryTableScan" in get_physical_plan(stage_support_tickets(tickets_df))
    tickets_df.unpersist()


def test_month_spine_truncates_bounds_to_month(spark):
    assert collect_sorted_rows(
        month_spine(spark, date(2023, 1, 31), date(2023, 3, 1))
    ) == [(date(2023, m, 1),) for m in (1, 2, 3)]
    assert month_spine(spark, date(2023, 3, 1), date(2023, 2, 28)).count() == 0


def test_day_spine_excludes_end_date_and_starts_weeks_on_sunday(spark):
    days_df = day_spine(spark, date(2024, 1, 6), date(2024, 1, 8))
    assert collect_sorted_rows(
        days_df, "date_day_of_month", "date_day_of_week", "date_week"
    ) == [(6, 7, 0), (7, 1, 1)]
    assert day_spine(spark, date(2024, 1, 6), date(2024, 1, 6)).count() == 0


def test_read_table_conforms_to_declared_schema(spark, tmp_path):
    expected_table = make_arrow_table(
        "support_tickets",
        [{"submitted_at": "2024-03-10T02:30:00", "satisfaction_score": 4}],
    )
    utc_timestamps = pa.array([datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)])
    source_table = expected_table.drop_columns(
        ["submitted_at", "satisfaction_score"]
    ).append_column("submitted_at", utc_timestamps)
    source_table = source_table.append_column(
        "satisfaction_score", pa.array([4])
    ).append_column("extra", pa.array(["x"]))
    pq.write_table(source_table, tmp_path / "support_tickets.parquet")
    tickets_df = read_table(spark, str(tmp_path), "support_tickets")
    assert tickets_df.dtypes == list(SUPPORT_TICKETS.items())
    assert_results_equal(tickets_df, expected_table)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_path = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        inner_path = create_scratch_folder(spark, "inside")
        assert inner_path.startswith(get_shared_folder(spark)) and files.exists(
            spark, inner_path
        )
    assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("name", ["", "..", "a/b", "a b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a valid"):
        Target(spark, str(tmp_path)).overwrite_table(name, spark.range(1))
    assert not any(Path(tmp_path).iterdir())


def test_assert_results_equal_detects_value_type_and_row_count_mismatches():
    for mismatched_table in (
        pa.table({"mrr": [100.01]}),
        pa.table({"mrr": [100]}),
        pa.table({"mrr": [100.0, 100.0]}),
    ):
        with pytest.raises(AssertionError):
            assert_results_equal(pa.table({"mrr": [100.0]}), mismatched_table)
