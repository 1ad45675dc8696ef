import pytest

from loanscope.sources.files import Location
from loanscope.sources.keyed_table import KeyedTable
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import collect_small, small_table
from tests.comparing import read_report


def create_failing_df(spark):
    return spark.range(4).selectExpr(
        "id AS key", "if(id = 3, raise_error('stopped'), 'lost') AS value"
    )


def create_key_value_df(spark, **values):
    return small_table(
        spark,
        [(ord(key), value) for key, value in values.items()],
        "key bigint, value string",
    )


def collect_sorted_pairs(df):
    return sorted((chr(row.key), row.value) for row in df.collect())


def test_table_is_overwritten_only_by_successful_write(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    assert not folder.has("letters")
    folder.write_table("letters", create_key_value_df(spark, a="old"))
    folder.write_table("letters", create_key_value_df(spark, b="new"))
    with pytest.raises(Exception, match="stopped"):
        folder.write_table("letters", create_failing_df(spark))
    assert collect_sorted_pairs(folder.read_table("letters")) == [("b", "new")]


def test_uncommitted_version_is_not_read_or_reused(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    folder.write_table("letters", create_key_value_df(spark, a="old"))
    (tmp_path / "letters" / "v000002").mkdir()
    assert folder.current("letters").name == "v000001"
    folder.write_table("letters", create_key_value_df(spark, a="new"))
    assert folder.current("letters").name == "v000003"


def test_reports_preserve_order_accents_delimiters_and_arrays(spark, tmp_path):
    df = small_table(
        spark,
        [(i, 'Cód; "x"', [i, 2]) for i in range(30)],
        "n int, text string, list array<int>",
    )
    OutputFolder(spark, tmp_path).write_report(
        "report", df.repartition(5).orderBy("n", ascending=False), ";"
    )
    expected = [
        {"n": str(i), "text": 'Cód; "x"', "list": f"[{i},2]"}
        for i in reversed(range(30))
    ]
    assert read_report(tmp_path, "report", ";") == expected


def test_upserts_replace_by_key_across_retries_failures_and_compaction(spark, tmp_path):
    table = KeyedTable(OutputFolder(spark, tmp_path), "letters", ["key"], max_layers=3)
    table.upsert(create_key_value_df(spark, a="1", b="1"))
    table.upsert(create_key_value_df(spark, b="2", c="2"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(create_failing_df(spark))
    assert collect_sorted_pairs(table.read()) == [("a", "1"), ("b", "2"), ("c", "2")]
    for _ in range(3):
        table.upsert(create_key_value_df(spark, c=None, d="3"))
        assert collect_sorted_pairs(table.read()) == [
            ("a", "1"),
            ("b", "2"),
            ("c", None),
            ("d", "3"),
        ]
    assert (
        len(
            [
                version
                for version in (tmp_path / "letters").iterdir()
                if "changes" not in version.name
            ]
        )
        == 2
    )


def test_upserts_avoid_directory_listing_and_bound_read_amplification(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            OutputFolder(spark, tmp_path), "letters", ["key"], max_layers=4
        )

    table, expected = open_table(), {}
    table.upsert(
        spark.range(1000, 30_000, 1, 1).selectExpr(
            "id AS key", "sha1(string(id)) AS value"
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Location, "children", lambda folder: pytest.fail(f"{folder} was listed")
        )
        for step in range(30):
            change = {chr(ord("a") + step * step % 11): str(step)}
            table.upsert(create_key_value_df(spark, **change))
            expected |= change
            assert (
                len({path.rpartition("/")[0] for path in table.read().inputFiles()})
                <= 4
            )
    assert collect_sorted_pairs(open_table().read().filter("key < 1000")) == sorted(
        expected.items()
    )
    assert open_table().read().count() == 29_000 + len(expected)
    active_versions = {path.split("/")[-2] for path in open_table().read().inputFiles()}
    assert {version.name for version in table.expired()} == {
        path.name for path in (tmp_path / "letters").iterdir()
    } - active_versions


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 9 rows"):
        collect_small(spark.range(10), limit=9)
