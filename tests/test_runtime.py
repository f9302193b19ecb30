"""Tests for the shared work directory and the CLI."""

from types import SimpleNamespace

import pytest

from loanmart.cli import main
from loanmart.jobs import JOBS, OPERATIONS
from loanmart.runtime import (
    CHECKPOINT_DIR_SETTING,
    TempTableScope,
    run_concurrently,
    materialize,
    new_work_path,
)
from loanmart.sources.warehouse import Warehouse
from loanmart.streaming.feeds import start_warehouse_stream, read_feed
from tests.tables import assert_same_rows, write_tables


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file for file in files
    )


def test_scope_removes_only_its_own_temp_tables(spark, work_tables):
    unscoped_df = materialize(spark.range(1))
    with TempTableScope() as outer:
        with TempTableScope() as inner:
            run_concurrently(spark, lambda size: materialize(spark.range(size)), [2, 3])
            retained_df = inner.keep(materialize(spark.range(4)))
            assert len(work_tables()) == 4
        outer.release(unscoped_df)
        assert len(work_tables()) == 2 and retained_df.count() == 4
    assert len(work_tables()) == 1 and unscoped_df.count() == 1


def test_scope_removes_temp_tables_on_error(spark, work_tables):
    with pytest.raises(ZeroDivisionError), TempTableScope():
        1 / materialize(spark.range(0)).count()
    assert not work_tables()


def test_stream_cleans_up_temp_tables(spark, tmp_path, work_tables):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    feed = str(tmp_path / "feed")
    spark.range(3).write.parquet(feed)

    def write_batch(batch_df, tag):
        warehouse.derived("seen").append(materialize(batch_df), tag)

    start_warehouse_stream(
        read_feed(spark, feed, "id long"), warehouse, "seen", write_batch
    ).awaitTermination()
    assert warehouse.derived("seen").read().count() == 3
    assert not work_tables()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        new_work_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda size: spark.range(size).count(), [2, 1]) == {
        2: 2,
        1: 1,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in (*JOBS.values(), *OPERATIONS))


def test_readme_lists_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert all(
        f"| `{job.__name__}` |" in readme for job in (*JOBS.values(), *OPERATIONS)
    )


def test_cli_runs_end_to_end_from_landing_to_report(
    spark, tmp_path, capsys, work_tables
):
    source = write_tables(
        tmp_path / "source",
        landed_loans=[(1, None, "L1")],
        landed_schedules=[(1, "L1", "S1", "2022-02-10", "100")],
        landed_payments=[(1, "L1", "P1", "2022-02-15", "100")],
    )
    warehouse_path = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    main(["create_warehouse", warehouse_path])
    main(["load_then_par_report", source, "--warehouse", warehouse_path])
    assert "|L1     |5       |100.00" in capsys.readouterr().out

    options = [
        "--as-of",
        "2022-02-12",
        "--thresholds",
        "1",
        "2",
        "--output",
        report_path,
    ]
    main(["portfolio_at_risk", warehouse_path, *options])
    assert_same_rows(
        spark.read.parquet(report_path), [(1, 1, 100, 100, 1.0), (2, 0, 0, 100, 0.0)]
    )

    statement = "SELECT payment_id FROM loan_payment JOIN loan_table USING (loan_id)"
    main(["run_sql", warehouse_path, statement])
    assert "|P1 " in capsys.readouterr().out
    assert not work_tables()


def test_cli_supports_custom_output_format_and_options(spark, tmp_path):
    warehouse_path = write_tables(tmp_path / "book", loan_table=[("L1", "B1")])
    sink_args = [
        "--output",
        str(tmp_path / "report"),
        "--format",
        "csv",
        "--option",
        "sep",
        ";",
    ]
    main(
        [
            "run_sql",
            warehouse_path,
            "SELECT loan_id, borrower_id FROM loan_table",
            *sink_args,
        ]
    )
    (file,) = (tmp_path / "report").glob("*.csv")
    assert file.read_text() == "loan_id;borrower_id\nL1;B1\n"
