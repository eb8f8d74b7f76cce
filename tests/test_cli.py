"""End-to-end CLI tests, from CSV input files to saved tables."""

from datetime import date

import pytest

from tests.support import rows_of
from touchline.cli import available_jobs, main
from touchline.operators.report_run import run_report, load_saved_reports
from touchline.plans import diagnostics, reports
from touchline.sources.schemas import FEED_SCHEMAS
from touchline.sources.warehouse import Warehouse

FEED_LINES = {
    "roster": ["1,L. Messo,FC Barca", "2,Z. Absent,Nordby", ",No Id"],
    "match_events": [
        "1,g,,attempt,1,Barca,lino messo,1",
        "2,g,,foul,2,Nordby,old retiree,0",
    ],
    "games": ["g,2022-05-01"],
}


def write_feed(directory, feed, name=None):
    path = directory / f"{name or feed}.csv"
    path.write_text("\n".join([",".join(FEED_SCHEMAS[feed].names), *FEED_LINES[feed]]))
    return str(path)


def test_build_with_reports(spark, tmp_path):
    roster_path, events_path, games_path = (
        write_feed(tmp_path, feed) for feed in FEED_SCHEMAS
    )
    output_dir = str(tmp_path / "out")
    input_args = [
        "--roster",
        roster_path,
        "--events",
        events_path,
        "--games",
        games_path,
    ]
    main(
        [
            "build",
            *input_args,
            "--output",
            output_dir,
            "--database",
            "from_cli",
            "--reports",
        ]
    )
    summary_df = spark.sql(
        "SELECT player, id, club, sum_goals FROM from_cli.player_summary"
    )
    assert rows_of(summary_df) == [("lino messo", 1, "Barca", 1)]
    warehouse = Warehouse(spark, output_dir)
    assert rows_of(warehouse.read("unmatched_players"), "player") == [("old retiree",)]
    assert rows_of(warehouse.read("roster_set_aside"), "name") == [("no id",)]


def test_reports_and_jobs_run_on_saved_build_with_custom_feed_formats(spark, tmp_path):
    feeds = {
        "roster": "id;name\n1;Al X;A;6'0;;;ST\n2;Bo Y;Tottenham Hotspur;6'0;;;CB",
        "events": "1|g||||A|al x|1\n2|g||||A|al x|1\n3|g||||Tottenham|bo y|1",
        "games": "id_odsp,date\ng,2022-05-01",
    }
    build_dir = str(tmp_path / "build")
    results_dir = str(tmp_path / "answers")
    input_args = [
        "--roster-format",
        "delimiter=;",
        "--events-format",
        "delimiter=|",
        "header=no",
    ]
    for feed, text in feeds.items():
        (tmp_path / feed).write_text(text)
        input_args += [f"--{feed}", str(tmp_path / feed)]
    main(["build", *input_args, "--output", build_dir])
    main(["load", *input_args, "--output", str(tmp_path / "raw")])
    funnel = rows_of(diagnostics.linkage_funnel(spark, build_dir))
    assert funnel == rows_of(diagnostics.linkage_funnel(spark, str(tmp_path / "raw")))
    assert diagnostics.team_name_gaps(spark, build_dir).isEmpty()

    for command, input_flag in [("report", "--build"), ("run", "--data")]:
        report_args = ["--set", "count=1", "above=0", "--output", results_dir]
        main([command, "top_positions", input_flag, build_dir, *report_args])
        assert rows_of(Warehouse(spark, results_dir).read("top_positions")) == [
            ("ST", 2.0)
        ]
    assert (
        run_report(spark, build_dir, "inspect_players", players=["bo y"]).first().id
        == 2
    )
    report_dfs = [report() for report in load_saved_reports(spark, build_dir).values()]
    result_dfs = [*report_dfs, reports.top_positions(spark, build_dir)]
    scanned_tables = {
        path.split("/")[-3] for df in result_dfs for path in df.inputFiles()
    }
    assert len(report_dfs) == 13
    assert scanned_tables == {"player_summary", "team_totals", "prepared_roster"}

    with pytest.raises(SystemExit, match="count, above"):
        main(["report", "top_positions", "--build", build_dir, "--set", "limit=3"])
    with pytest.raises(FileNotFoundError, match="no finished build"):
        run_report(spark, results_dir, "top_positions")


def test_build_by_header_handles_extra_and_reordered_columns(spark, tmp_path):
    attribute_headers = ",".join(
        name.title() for name in FEED_SCHEMAS["roster"].names[3:]
    )
    exports = {
        "roster": f",Club,Preferred Foot,Name,ID,{attribute_headers}\n0,FC Barca,Left,L. Messo,7,5'7",
        "events": "is_goal,text,player,event_team,id_odsp\n1,Goal!,lino messo,Barca,g",
        "games": "odds,date,id_odsp\n1.5,2022-05-01,g",
    }
    args = ["build", "--output", str(tmp_path / "out"), "--by-header", "--reports"]
    for feed, text in exports.items():
        (tmp_path / feed).write_text(text)
        args += [f"--{feed}", str(tmp_path / feed)]
    main(args)
    summary_df = Warehouse(spark, str(tmp_path / "out")).read("player_summary")
    assert summary_df.dtypes[:4] == [
        ("player", "string"),
        ("id", "bigint"),
        ("club", "string"),
        ("height", "string"),
    ]
    assert rows_of(summary_df, "id", "height", "max_date") == [
        (7, "5'7", date(2022, 5, 1))
    ]


def test_run_saves_job_output(spark, tiny_dir, tmp_path):
    for job_name in ("team_name_gaps", "match_exact_name"):
        main(["run", job_name, "--data", tiny_dir, "--output", str(tmp_path)])
        saved_df = Warehouse(spark, str(tmp_path)).read(job_name)
        assert rows_of(saved_df) == rows_of(available_jobs()[job_name](spark, tiny_dir))


def test_watch_loads_each_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("monday", "tuesday"):
        write_feed(inbox, "match_events", name)
        main(
            [
                "watch",
                "--inbox",
                str(inbox),
                "--output",
                str(tmp_path / "out"),
                "--once",
            ]
        )
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "rows"))
    assert rows_of(loaded_df, "name") == [("l. messo",)] * 2 + [("o. retiree",)] * 2


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(available_jobs())
