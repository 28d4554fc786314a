"""End-to-end tests for each CLI subcommand, from arguments to output files."""

import shutil

import pytest

from sitewarden.cli import main
from sitewarden.streaming.archives import get_ingest_log
from tests.brute_force.archives import ArchiveQueryOracle
from tests.support import assert_same_rows, rows_of, stored_rows, write_table, build_zip

SCOPE_ARGS = "--state OR --opened-after 2019-01-01"
SITE_ARGS = (
    "--index-url https://example.org/rules "
    "--division-url https://state.example.org/rules/division-{}.aspx"
)


@pytest.fixture
def run_command(spark, data_root, tmp_path):
    """Return a function that runs a command on the smallest dataset and returns its output names."""

    def run(command):
        output_dir = tmp_path / "output"
        main(
            [
                *command.split(),
                "--data",
                str(data_root / "sf0.001"),
                "--output",
                str(output_dir),
            ]
        )
        output_paths = [*output_dir.iterdir(), *output_dir.glob("state=OR/*")]
        return " ".join(
            sorted(path.name for path in output_paths if path.name != "state=OR")
        )

    return run


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (f"violations-report {SCOPE_ARGS}", "violations_report"),
        (
            f"inspections-report {SCOPE_ARGS} --append",
            "bookmark inspections_report locations",
        ),
        (
            "reports --states OR CA=SR --opened-after 2019-01-01",
            "bookmark inspections_report locations state=CA violations_report",
        ),
        (
            "report-updates --states OR --opened-after 2019-01-01",
            "inspections_ledger inspections_updates violations_ledger violations_updates",
        ),
        ("national-report --rules-state OR", "national_report"),
        (
            "consolidate --run-date 2020-03-01 --full-history",
            "load_log quarantine tables",
        ),
        (
            f"catalog {SITE_ARGS} --start-from-catalogs",
            "federal_catalog parsed_pages rejected_pages rule_lookup state_catalog",
        ),
        ("query select_snapshots", "select_snapshots"),
    ],
)
def test_command_writes_expected_outputs(run_command, command, written):
    assert run_command(command) == written


@pytest.fixture
def landing(data_root, tmp_path):
    for row in stored_rows(data_root / "sf0.001", "landed_archives"):
        archive_path = tmp_path / "in" / row["file_path"]
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        archive_path.write_bytes(row["file_bytes"])
    return tmp_path / "in"


def test_nightly_job_reads_zip_files_from_landing_folder(run_command, landing):
    assert run_command(
        f"nightly {SCOPE_ARGS} --run-date 2020-03-01 --landing {landing}"
    ) == (
        "bookmark inspections_report load_log locations quarantine tables violations_report"
    )


def test_stream_ingests_zip_files_from_landing_folder(
    spark, run_command, landing, data_root, tmp_path
):
    run_command(f"stream archives --landing {landing}")
    log_df = get_ingest_log(spark, str(tmp_path / "output")).read().drop("file_path")
    oracle = ArchiveQueryOracle(stored_rows(data_root / "sf0.001", "landed_archives"))
    assert_same_rows(log_df, [row[1:] for row in oracle.stream_archive_ingest()])


def test_stream_loads_static_inputs(run_command, data_root, tmp_path):
    (tmp_path / "violation").mkdir()
    shutil.copy(data_root / "sf0.001" / "violation.parquet", tmp_path / "violation")
    written = run_command(f"stream citation-feed --landing {tmp_path}")
    assert written == "checkpoints citation_feed keyless_violations"


def test_commands_consume_upstream_outputs(spark, tmp_path, capsys):
    # The page and the records are synthetic test data.
    page = (
        '<div class="anchor rule-section"><tr><td>296-1<td>Fresh wording</table></div>'
    )
    csv_by_dataset = {
        "inspection": "activity_nr,site_state,open_date,load_dt\n"
        "7,WA,2020-01-01,2020-01-02 00:00:00",
        "violation": "activity_nr,citation_id,inspector,standard\n7,01,Kim,WAC 296-1(a)",
    }
    archives = [
        {
            "file_path": f"office/enf_{name}_20200301.csv.zip",
            "file_bytes": build_zip({f"enf_{name}12.csv": content}),
        }
        for name, content in csv_by_dataset.items()
    ]
    write_table(tmp_path, "rule_pages", [{"url": "http://s/9", "html": page}])
    write_table(tmp_path, "landed_archives", archives)

    report_args = "violations-report --state WA --opened-after 2019-01-01".split()
    for command in (
        "catalog --index-url x --division-url http://s/{} --divisions 9 --rule-prefix 296".split(),
        "consolidate --run-date 2020-03-02 2020-03-01".split(),
        ["vacuum"],
        ["maintain-locations"],
        report_args,
        [*report_args, "--code-prefix", "WAC "],
        "query violation_counts".split(),
        ["superseded"],
    ):
        capsys.readouterr()
        output_dir = str(tmp_path / "output")
        main(
            [
                *command,
                "--data",
                output_dir,
                "--data",
                str(tmp_path),
                "--output",
                output_dir,
            ]
        )

    [superseded_path] = capsys.readouterr().out.splitlines()
    assert "/state=WA/violations_report/edition-00000001-" in superseded_path
    main(["editions", "--output", output_dir])
    editions = {
        folder.split("/")[-2]: folder for folder in capsys.readouterr().out.splitlines()
    }
    report_df = spark.read.csv(editions["violations_report"], header=True)
    assert rows_of(report_df, "paragraph_text", "extra_fields") == [
        ("Fresh wording", "inspector=Kim")
    ]
    assert rows_of(spark.read.parquet(editions["violation_counts"]), "violations") == [
        (1,)
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["query", "violation_counts", "--data", str(tmp_path)])
    assert "inspection is absent" in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "The ten most cited sections" in capsys.readouterr().out
