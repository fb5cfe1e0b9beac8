"""Tests for ingest and upsert jobs. All input lines defined here are synthetic, and most are deliberately invalid."""

import pytest

from minespark.plans import ingest, ingest_sql
from minespark.sources import filesystem
from minespark.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at_hour,
    write_rows,
)

JOBS = [
    (ingest.survey_csv_ingest, ingest_sql.SURVEY_LINE_STATUS),
    (ingest.ratings_csv_ingest, ingest_sql.RATING_LINE_STATUS),
    (ingest.baskets_csv_ingest, ingest_sql.BASKET_LINE_STATUS),
    (ingest.users_json_ingest, ingest_sql.USER_LINE_STATUS),
    (ingest.ratings_upsert, ingest_sql.RATINGS_AFTER_MERGE),
    (ingest.user_profiles_upsert, ingest_sql.PROFILES_AFTER_MERGE),
]


def build_expected_rows(cases, width: int) -> list[tuple]:
    """Build expected rows from (line, status, fields...) cases, with sequential line IDs and null padding."""
    return [
        (line_id, *expected, *[None] * (width - len(expected)))
        for line_id, (_, *expected) in enumerate(cases)
    ]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_survey_parsing_follows_rfc_4180(spark, tmp_path):
    def build_record(first_field: str, last_field: str) -> str:
        return ",".join(
            [first_field, "", "NA", '" Île, ""x"""', *['""'] * 124, last_field]
        )

    long_answer = 'word, "quoted"\r\n' * 20_000
    cases = [
        (
            build_record("1", '"two\nlines, ""quoted"""'),
            "ok",
            "1",
            ' Île, "x"',
            None,
            None,
            'two\nlines, "quoted"',
            3,
        ),
        (build_record("", "NA"), "ok", None, ' Île, "x"', None, None, "NA", 1),
        (
            build_record("2", '"' + long_answer.replace('"', '""') + '"'),
            "ok",
            "2",
            ' Île, "x"',
            None,
            None,
            long_answer,
            3,
        ),
        (build_record('"Respondent"', "x"), "header"),
        (build_record("3", '"never closed'), "malformed"),
        (build_record("3", '"closed""'), "malformed"),
        (build_record("3", 'x,"one too many'), "malformed"),
        (build_record("3", "x,"), "malformed"),
        ("Respondent,cut off", "malformed"),
        ("", "blank"),
        (None, "blank"),
    ]
    column_names = [
        "Respondent",
        *(f"Question{position}" for position in range(1, 129)),
    ]
    write_rows(
        tmp_path,
        "survey_questions",
        [(name, "?", position) for position, name in enumerate(column_names)][::-1],
    )
    write_rows(
        tmp_path,
        "survey_lines",
        [(line_id, "a.csv", case[0]) for line_id, case in enumerate(cases)],
    )
    output_dir = tmp_path / "out"
    assert_same_rows(
        ingest.survey_csv_ingest(spark, str(tmp_path), str(output_dir)),
        build_expected_rows(cases, 7),
    )

    valid_df = spark.read.parquet(str(output_dir / "table"))
    assert (valid_df.count(), valid_df.columns) == (
        3,
        ["line_id", *map(str.lower, column_names)],
    )
    quarantined = [
        (line_id, status, line)
        for line_id, (line, status, *_) in enumerate(cases)
        if status != "ok"
    ]
    assert_same_rows(spark.read.parquet(str(output_dir / "quarantine")), quarantined)


def test_survey_detects_header_without_dictionary_and_allows_text_after_quote(
    spark, tmp_path
):
    column_names = ["Number", *(f"Q{position}" for position in range(1, 129))]
    write_rows(
        tmp_path,
        "survey_questions",
        [(name, "?", position) for position, name in enumerate(column_names)],
    )
    lines = [
        "Respondent" + "," * 128,
        '1,,,"a""b"c"d' + "," * 125,
        '2,,,"a""b' + "," * 125,
    ]
    write_rows(
        tmp_path,
        "survey_lines",
        [(line_id, "a.csv", line) for line_id, line in enumerate(lines)],
    )
    actual_df = ingest.survey_csv_ingest(spark, str(tmp_path))
    assert_same_rows(
        actual_df.select("status", "country"),
        [("header", None), ("ok", 'a"bc"d'), ("malformed", None)],
    )
    assert_matches_sql(actual_df, tmp_path, ingest_sql.SURVEY_LINE_STATUS)


def test_rejects_incomplete_data_dictionary(spark, tmp_path):
    write_rows(tmp_path, "survey_questions", [("Respondent", "?", 0)])
    with pytest.raises(ValueError, match="each of the 129 positions"):
        ingest.survey_csv_ingest(spark, str(tmp_path))


def test_rating_lines_get_first_matching_status(spark, tmp_path, either_route):
    cases = [
        ("who,what,3", "header"),
        (" u , B\r,4.5\r,extra", "ok", "u", "B", 4.5),
        ("\tu,b,05", "ok", "\tu", "b", 5.0),
        ("who,what,3", "header"),
        ("u;b;3", "short"),
        ("\r", "short"),
        (" ,b,x", "no_id"),
        *(
            (f"u,b,{stars}", "bad_stars")
            for stars in ("", "0.9", "5.01", "4.", "+4", "4e0", "NaN", "４", "4\n")
        ),
        ("", "blank"),
        (None, "blank"),
    ]
    other_file_rows = [(100, "b.csv", None), (101, "b.csv", "who,what,3")]
    write_rows(
        tmp_path,
        "rating_lines",
        other_file_rows + [(n, "a.csv", case[0]) for n, case in enumerate(cases)],
    )
    other_file_expected = [
        (100, "blank", None, None, None),
        (101, "ok", "who", "what", 3.0),
    ]
    assert_same_rows(
        ingest.ratings_csv_ingest(spark, str(tmp_path)),
        build_expected_rows(cases, 4) + other_file_expected,
    )


def test_load_detects_header_per_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text("user,business,stars\r\nu,b,4\r\nu,b\r\n")
    (tmp_path / "raw/b.csv").write_text("who,what,how\nv,b,5\n\n")
    status_counts_df = ingest.run_load(
        spark, "ratings", f"{tmp_path}/raw", f"{tmp_path}/out"
    )
    assert dict(status_counts_df.collect()) == {
        "header": 2,
        "ok": 2,
        "short": 1,
        "blank": 1,
    }
    valid_df = (
        spark.read.parquet(f"{tmp_path}/out/table").orderBy("line_id").drop("line_id")
    )
    assert valid_df.collect() == [("u", "b", 4.0), ("v", "b", 5.0)]


def test_basket_lines_require_64_bit_id_and_word(spark, tmp_path):
    cases = [
        (" +7 , Café\t\r,extra", "ok", 7, "Café\t"),
        ("-9223372036854775808,w", "ok", -(2**63), "w"),
        *(
            (f"{review_id},w", "bad_id")
            for review_id in ("9223372036854775808", "7.0", "", "\t7", "７")
        ),
        ("7, ", "no_word"),
        ("7", "short"),
        ("", "blank"),
    ]
    write_rows(
        tmp_path,
        "basket_lines",
        [(line_id, case[0]) for line_id, case in enumerate(cases)],
    )
    assert_same_rows(
        ingest.baskets_csv_ingest(spark, str(tmp_path)), build_expected_rows(cases, 3)
    )


def test_user_lines_require_single_json_object_with_valid_types(spark, tmp_path):
    malformed_lines = [
        None,
        "",
        "null",
        "5",
        '[{"user_id":"a"}]',
        '{"user_id":"a"',
        "{'user_id':'a'}",
    ]
    trailing_data_lines = [
        '{"user_id":"a"}' + suffix
        for suffix in (" x", "]", "{}", ",{}", ',{"user_id":"b"}]')
    ]
    invalid_counts = [
        '"4"',
        "4.0",
        "4e0",
        "9223372036854775808",
        "true",
        "[4]",
        '{"n":1}',
        '{"n":1,"n":2}',
    ]
    cases = [
        (
            ' {"average_stars":4,"user_id":"\\u00e9","useful":-1,"review_count":3} ',
            "ok",
            "é",
            3,
            -1,
            4.0,
        ),
        (
            '{"user_id":"a","votes":{"useful":9},"Useful":8,"average_stars":3.91}',
            "ok",
            "a",
            None,
            None,
            3.91,
        ),
        (
            '{"user_id":7,"user_id":"","useful":"x","useful":2,"review_count":null}',
            "ok",
            "",
            None,
            2,
            None,
        ),
        *(
            (line, "malformed")
            for line in (
                *malformed_lines,
                *trailing_data_lines,
                '{"user_id":"a","x":NaN}',
            )
        ),
        *(
            (line, "no_id")
            for line in ("{}", '{"user_id":null}', '{"user_id":7,"useful":"x"}')
        ),
        *(
            ('{"user_id":"a","review_count":' + count + "}", "bad_value")
            for count in invalid_counts
        ),
        ('{"user_id":"a","average_stars":"4.5"}', "bad_value"),
        (
            '{"user_id":"{a","useful":{"n":1,"n":2},"useful":3}',
            "ok",
            "{a",
            None,
            3,
            None,
        ),
        ('{"user_id":"a","useful":3,"useful":{"n":1,"n":2}}', "bad_value"),
        ('{"user_id":"a","user_id":{"n":1,"n":2}}', "no_id"),
    ]
    write_rows(
        tmp_path,
        "user_lines",
        [(line_id, case[0]) for line_id, case in enumerate(cases)],
    )
    assert_same_rows(
        ingest.users_json_ingest(spark, str(tmp_path)), build_expected_rows(cases, 5)
    )


@pytest.fixture
def rating_dir(spark, tmp_path):
    rows = [
        (1, "u", "a", 2.0),
        (2, "u", "a", 3.0),
        (3, "u", "a", 9.0),
        (4, "u", "b", 4.0),
    ]
    write_rows(tmp_path, "ratings_train", rows)
    events = [
        (1, "u", "a", 5.0, timestamp_at_hour(2)),
        (2, "u", "a", 1.0, timestamp_at_hour(1)),
        (3, "v", "a", 2.0, timestamp_at_hour(1)),
    ]
    write_rows(
        tmp_path,
        "rating_feed",
        [
            *events,
            events[1],
            (4, "v", "a", 4.0, timestamp_at_hour(1)),
            (5, "u", "b", 1.0, None),
        ],
    )
    return str(tmp_path)


def test_ratings_upsert_is_idempotent_and_ignores_stale_events(
    spark, rating_dir, tmp_path
):
    output_dir = str(tmp_path / "store")
    expected = [
        ("u", "a", 5.0, 3.0, "updated"),
        ("u", "b", 4.0, 4.0, "unchanged"),
        ("v", "a", 4.0, None, "inserted"),
    ]
    assert_same_rows(ingest.ratings_upsert(spark, rating_dir, output_dir), expected)
    expected_unchanged = [
        (user, business, stars, stars, "unchanged")
        for user, business, stars, *_ in expected
    ]
    assert_same_rows(
        ingest.ratings_upsert(spark, rating_dir, output_dir), expected_unchanged
    )
    write_rows(
        tmp_path / "late", "rating_feed", [(9, "u", "a", 1.0, timestamp_at_hour(1))]
    )
    assert_same_rows(
        ingest.ratings_upsert(spark, str(tmp_path / "late"), output_dir),
        expected_unchanged,
    )


def test_interrupted_upsert_leaves_table_unchanged(
    spark, rating_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "store")
    before = (
        ingest.ratings_upsert(spark, rating_dir, output_dir)
        .select("user_id", "business_id", "stars")
        .collect()
    )
    write_rows(rating_dir, "rating_feed", [(9, "u", "b", 1.0, timestamp_at_hour(9))])

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(filesystem, "publish_text", raise_interrupted)
    with pytest.raises(InterruptedError):
        ingest.ratings_upsert(spark, rating_dir, output_dir)
    assert_same_rows(
        TableStore(spark, output_dir)
        .read("ratings")
        .select("user_id", "business_id", "stars"),
        before,
    )


def test_latest_valid_record_replaces_entire_profile(spark, tmp_path):
    write_rows(tmp_path, "user_profiles", [("a", 1, 1, 1.0), ("b", 2, 2, 2.0)])
    lines = [
        '{"user_id":"a","useful":5}',
        '{"user_id":"a","review_count":7}',
        '{"user_id":"a","useful":"x"}',
    ]
    write_rows(tmp_path, "user_lines", enumerate([*lines, '{"user_id":"A"}']))
    output_dir = str(tmp_path / "store")
    expected = [
        ("a", 7, None, None, "replaced"),
        ("b", 2, 2, 2.0, "kept"),
        ("A", None, None, None, "inserted"),
    ]
    assert_same_rows(
        ingest.user_profiles_upsert(spark, str(tmp_path), output_dir), expected
    )
    rerun_df = ingest.user_profiles_upsert(spark, str(tmp_path), output_dir)
    assert_same_rows(rerun_df.drop("change"), [row[:-1] for row in expected])
