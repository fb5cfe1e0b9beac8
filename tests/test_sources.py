from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from minespark import limits
from minespark.session import run_concurrently
from minespark.sources import files, scratch, store
from minespark.sources.store import Append, Replace, TableStore, Upsert
from minespark.sources.tables import create_small_dataframe
from tests.support import assert_same_rows


def create_key_value_df(spark, rows):
    return create_small_dataframe(spark, rows, "key int, value int")


def test_read_ratings_assigns_line_ids_by_file_name_and_position(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    for name, numbers in (("b.csv", range(5, 300)), ("a.csv", range(5))):
        (tmp_path / name).write_text(
            "who,what,stars\r\n" + "".join(f"u{n},b,{n}\r\n" for n in numbers)
        )
    ratings = files.read_ratings(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.stars for row in ratings] == list(range(300))


def test_read_ratings_parses_malformed_values_as_null(spark, tmp_path):
    (tmp_path / "ratings").write_text(
        "user_id,business_id,stars,line_id\n u,b,many,7\nu,,4,8\n"
    )
    assert_same_rows(
        files.read_ratings(spark, f"{tmp_path}/ratings"),
        [(7, " u", "b", None), (8, "u", None, 4.0)],
    )


def test_read_baskets_parses_quotes_only_when_enabled(spark, tmp_path):
    (tmp_path / "plain").write_text(
        '1,word \nx,word\n2,"great"\n3,"great\n 4 ,great\n5,a,b\n'
    )
    (tmp_path / "quoted").write_text('1,word \nx,word\n2,"a,b"\n')
    common_rows = [(1, "word "), (None, "word")]
    expected_plain = [
        *common_rows,
        (2, '"great"'),
        (3, '"great'),
        (4, "great"),
        (5, "a"),
    ]
    assert_same_rows(files.read_baskets(spark, f"{tmp_path}/plain"), expected_plain)
    assert_same_rows(
        files.read_baskets(spark, f"{tmp_path}/quoted", quoted=True),
        [*common_rows, (2, "a,b")],
    )


def test_read_users_casts_fields_and_keeps_corrupt_records_as_null_rows(
    spark, tmp_path
):
    lines = [
        '{"user_id":"a","review_count":3,"friends":["b"]}',
        '{"user_id":',
        '{"user_id":"c","useful":"many"}',
    ]
    (tmp_path / "users").write_text(
        "\n".join([*lines, '{"user_id":"d","review_count":4.0,"useful":"12"}'])
    )
    expected = [
        ("a", 3, None, None),
        (None, None, None, None),
        ("c", None, None, None),
        ("d", 4, 12, None),
    ]
    assert_same_rows(files.read_users(spark, f"{tmp_path}/users"), expected)


def test_read_data_dictionary_numbers_entries_in_file_order(spark, tmp_path):
    (tmp_path / "schema.csv").write_text(
        'Column,QuestionText\nRespondent,Number\nHobby,"Well, do\nyou?"\n'
    )
    dictionary_df = files.read_data_dictionary(spark, f"{tmp_path}/schema.csv")
    assert_same_rows(
        dictionary_df, [("Respondent", "Number", 0), ("Hobby", "Well, do\nyou?", 1)]
    )


def test_commit_updates_tables_atomically_and_keeps_old_versions_readable(
    spark, tmp_path
):
    writer = TableStore(spark, tmp_path)
    for batch_id, rows in enumerate(([(1, 10), (2, 20)], [(2, 21), (3, 31)])):
        df = create_key_value_df(spark, rows)
        writer.commit(
            keyed=Upsert(df, ["key"]), log=Append(df), last=Replace(df), batch=batch_id
        )

    reader = TableStore(spark, tmp_path)
    assert (reader.version, reader.properties) == (2, {"batch": 1})
    assert_same_rows(reader.read("keyed"), [(1, 10), (2, 21), (3, 31)])
    assert_same_rows(
        reader.read(
            "keyed", matching=create_key_value_df(spark, [(2, 0)]).select("key")
        ),
        [(2, 21)],
    )
    assert_same_rows(reader.read("log"), [(1, 10), (2, 20), (2, 21), (3, 31)])
    assert_same_rows(reader.read("last"), [(2, 21), (3, 31)])
    assert_same_rows(
        TableStore(spark, tmp_path, version=1).read("keyed"), [(1, 10), (2, 20)]
    )
    assert [Path(folder).parent.name for folder in reader.unused_folders()] == ["last"]


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.commit(good=Replace(create_key_value_df(spark, [(1, 1)])))
    with pytest.raises(Exception, match="on purpose"):
        failing_df = create_key_value_df(spark, [(1, 1)]).selectExpr(
            "int(raise_error('on purpose')) AS key"
        )
        writer.commit(
            good=Replace(create_key_value_df(spark, [(2, 2)])), bad=Replace(failing_df)
        )
    assert_same_rows(TableStore(spark, tmp_path).read("good"), [(1, 1)])


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit(note="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(note="second")
    assert TableStore(spark, tmp_path).properties == {"note": "first"}


def test_upserts_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    writer = TableStore(spark, tmp_path)
    expected = {key: key for key in range(20_000)}
    writer.commit(table=Upsert(create_key_value_df(spark, expected.items()), ["key"]))
    for step in range(6):
        updates = {step: -1, 7: step, -step - 1: step}
        writer.commit(
            table=Upsert(create_key_value_df(spark, updates.items()), ["key"])
        )
        expected |= updates
    assert_same_rows(writer.read("table"), expected.items())
    part_versions = {
        Path(file).parent.name.split("-")[0]
        for file in writer.read("table").inputFiles()
    }
    assert "v1" in part_versions and len(part_versions) <= 3


def test_key_lookup_prunes_buckets(spark, tmp_path, configure):
    configure(limits.BUCKET_BYTES, 10_000)
    writer, expected = TableStore(spark, tmp_path), {}
    for updates in (
        {key: 0 for key in range(20_000)},
        {key: 1 for key in range(5000)},
        {7: 2},
    ):
        writer.commit(
            table=Upsert(
                create_key_value_df(spark, updates.items()).coalesce(1), ["key"]
            )
        )
        expected |= updates
    assert_same_rows(writer.read("table"), expected.items())
    matched_df = writer.read(
        "table",
        matching=create_small_dataframe(spark, [(7,), (8,), (9000,)], "key bigint"),
    )
    assert_same_rows(matched_df, [(7, 2), (8, 1), (9000, 0)])
    assert (
        len(matched_df.inputFiles()) <= 7 < len(writer.read("table").inputFiles()) - 4
    )
    assert writer.read(
        "table", matching=create_small_dataframe(spark, [], "key int")
    ).isEmpty()
    assert writer.unused_folders() == []


def test_job_deletes_scratch_tables_not_referenced_by_its_result(spark):
    scratch_dfs = []

    @scratch.frees_scratch
    def job(session):
        scratch_dfs.append(scratch.materialize(session.range(3)))
        scratch_dfs.append(scratch.materialize(scratch_dfs[0].filter("id > 0")))
        return scratch_dfs[1]

    def check_files_exist() -> list[bool]:
        return [Path(urlparse(df.inputFiles()[0]).path).exists() for df in scratch_dfs]

    with scratch.scratch_scope(spark):
        assert job(spark).count() == 2 and check_files_exist() == [False, True]
    assert check_files_exist() == [False, False]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file(_=None) -> Path:
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file, range(2)),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_folder_is_resolved_from_session_config():
    def make_mock_session(master: str, conf: dict):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        scratch.get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(scratch.get_shared_folder(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_mock_session("yarn", {}))
