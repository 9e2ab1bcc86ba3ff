import pytest

from reelfeed import cli
from reelfeed.definitions import get_all_queries
from reelfeed.schemas import RATING_FIELDS
from reelfeed.sinks.documents import json_collection
from reelfeed.sinks.tables import Table
from reelfeed.sources.archives import read_records
from reelfeed.sources.dataset import load_table
from tests.support import collect_sorted_rows, write_file

CATALOG = [("t1", 7.5, 10), ("t2", None, None)]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to a temporary directory with three input files."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    header = "tconst\taverageRating\tnumVotes"
    write_file(
        tmp_path / "drop/title.basics.tsv", "tconst\tprimaryTitle", "t1\tOne", "t2\tTwo"
    )
    write_file(
        tmp_path / "drop/title.ratings.tsv", header, "t1\t5.0\t10", "t2\t6.0\t20"
    )
    write_file(tmp_path / "feed.tsv", header, "t1\t7.5\t\\N")
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


def test_publish_archive_and_refresh_end_to_end(spark, folder, run):
    assert run("publish --dir @drop --topic @bulk --pack") == 0
    assert (
        run("archive --topic @bulk --archives @store --checkpoint @archiver --once")
        == 0
    )
    assert run("publish --files @feed.tsv --topic @live --pack 1") == 0
    archive_args = (
        "--titles @store/title.basics.tsv.json --ratings @store/title.ratings.tsv.json"
    )
    output_args = "--target @catalog --run-log @log --checkpoint @refresh"
    assert run(f"refresh {archive_args} --topic @live {output_args} --once") == 0

    assert (
        collect_sorted_rows(Table(spark, folder / "catalog").read(), *RATING_FIELDS)
        == CATALOG
    )
    assert collect_sorted_rows(Table(spark, folder / "log").read()) == [
        (0, 1, 1, True, 2, 2, 2)
    ]


def test_run_all_builds_catalog_from_loaded_files(spark, folder, run):
    assert run("load @drop @store") == 0
    args = "--bulk-files @store/title.basics.tsv @store/title.ratings.tsv --feed-files @feed.tsv"
    for _ in range(2):
        assert run(f"run-all {args} --work @work --target @catalog --json") == 0
    assert (
        collect_sorted_rows(
            json_collection(spark, folder / "catalog").read(), *RATING_FIELDS
        )
        == CATALOG
    )


def test_missing_input_path_fails_run_and_preserves_catalog(spark, folder, run):
    common_args = (
        "@drop/title.ratings.tsv --feed-files @feed.tsv --work @work --target @catalog"
    )
    assert run(f"run-all --bulk-files @drop/title.basics.tsv {common_args}") == 0
    assert run(f"run-all --bulk-files @dorp/title.basics.tsv {common_args}") == 1
    assert (
        collect_sorted_rows(spark.read.parquet(str(folder / "catalog")), *RATING_FIELDS)
        == CATALOG
    )


def test_archive_maintenance_commands(spark, folder, run):
    ratings_args = "@store/title.ratings.tsv.json --kind ratings"
    for line in (
        "publish --dir @drop --topic @bulk --pack",
        "backfill --topic @bulk --archives @store",
        "reroute --topic @bulk --archives @store",
        f"compact {ratings_args}",
        f"flatten {ratings_args} --output @flat",
        f"export {ratings_args} --output @export",
    ):
        assert run(line) == 0

    assert (
        read_records(spark, folder / "store/title.basics.tsv.json", ["tconst"]).count()
        == 4
    )
    expected = [("t1", "5.0", "10"), ("t2", "6.0", "20")]
    assert (
        collect_sorted_rows(Table(spark, folder / "flat").read(), *RATING_FIELDS)
        == expected
    )
    assert (
        collect_sorted_rows(
            spark.read.csv(str(folder / "export"), sep="\t", header=True)
        )
        == expected
    )


def test_follow_consumes_published_changes(spark, folder, run):
    files = "@drop/title.ratings.tsv @feed.tsv"
    assert run(f"publish-changes {files} --already-sent 1 --topic @live") == 0
    assert (
        run(
            "follow cast_update_fields --live-topic @live --work @job --once --output @out"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(folder / "out")), *RATING_FIELDS
    ) == [("t1", 7.5, None)]


def test_follow_on_update_log_matches_query_output(spark, folder, run, awkward_dir):
    load_table(spark, awkward_dir, "rating_updates").write.parquet(str(folder / "log"))
    assert (
        run(
            "follow stream_update_bursts --update-log @log --work @job --once --output @a"
        )
        == 0
    )
    assert run(f"query stream_update_bursts --data {awkward_dir} --output @b") == 0
    live, replayed = (
        collect_sorted_rows(spark.read.parquet(str(folder / name))) for name in "ab"
    )
    assert live == replayed != []


@pytest.mark.parametrize(
    "line",
    [
        "publish --topic @bulk",
        "publish --files @absent.tsv @feed.tsv --topic @bulk",
        "refresh --titles @no --ratings @no --topic @live --target @catalog --checkpoint @c --once",
        "follow stream_drop_resends --work @job --once",
    ],
)
def test_failed_command_logs_error_and_returns_exit_code_one(run, caplog, line):
    assert run(line) == 1
    assert "ERROR" in caplog.text


def test_trigger_interval_defaults_to_five_seconds():
    args = "archive --topic t --archives a --checkpoint c".split()
    assert cli.build_parser().parse_args(args).interval == "5 seconds"


def test_kafka_option_is_repeatable_and_allows_equals_in_value():
    args = "publish --topic t --kafka-option a=b=c --kafka-option d=".split()
    assert cli.build_parser().parse_args(args).kafka_option == [("a", "b=c"), ("d", "")]


def test_list_prints_every_query_with_description(run, capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)
