"""CLI exit codes and output."""

from subtide.cli import main
from tests.support import assert_results_equal, run_reference_query, collect_sorted_rows


def test_jobs_command_lists_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "monthly_recurring_revenue       Recurring revenue per month"
        in capsys.readouterr().out
    )


def test_build_test_and_metrics_commands_end_to_end(spark, small_sample, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "answer")
    selected_models = ["retention_metrics", "customer_churn_analysis"]
    assert (
        main(
            [
                "build",
                "--source",
                small_sample,
                "--target",
                warehouse_path,
                "--select",
                *selected_models,
            ]
        )
        == 0
    )
    assert main(["test", "--target", warehouse_path]) == 1

    metric_args = ["--measures", "users_count", "--dimensions", "customer_status"]
    assert (
        main(
            [
                "metrics",
                "--target",
                warehouse_path,
                *metric_args,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "customer_status") == [
        ("churned",),
        ("retained",),
    ]


def test_run_writes_full_result(spark, small_sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "reconcile_endings",
                "--source",
                small_sample,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_results_equal(
        spark.read.parquet(output_path),
        run_reference_query(small_sample, "reconcile_endings"),
    )


def test_run_supports_order_by_and_as_of(spark, small_sample, capsys):
    options = ["--as-of", "2023-02-01", "--order-by", "date_day DESC", "--show", "1"]
    assert (
        main(["run", "daily_recurring_revenue", "--source", small_sample, *options])
        == 0
    )
    assert "2023-01-31" in capsys.readouterr().out


def test_errors_return_nonzero_exit_code(spark, small_sample, tmp_path):
    assert (
        main(
            ["run", "check_churn_flags", "--source", small_sample, "--account-id", "A1"]
        )
        == 1
    )
    assert main(["classify", "--source", str(tmp_path / "nowhere"), "--dry-run"]) == 1
    assert main(["test", "--target", str(tmp_path)]) == 1
