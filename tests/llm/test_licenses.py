"""Test license detection against a brute-force phrase search."""

import re

from minespark.llm import jobs, licenses
from tests.llm import samples
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BSD_TEXT = next(
    template.text for template in licenses.DEFAULT_TEMPLATES if template.label == "bsd"
)


def expected_license_findings(doc_id, text: str) -> tuple:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match.group().lower(), text)
    )
    phrases = [(phrase.label, phrase.text.split()) for phrase in licenses.BASE_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, terms in phrases
        if words[i : i + len(terms)] == terms
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_phrase_detection_matches_brute_force(spark, data_dir, tmp_path):
    texts = [
        "CC BY cc_by cc-by, cc cc by by; MIT\nLicense",
        "gnu general public x general public license; gnu general lesser public license; apache x license",
        "MİT license, émit license, mit licensé, mit license, submit license",
        "GNU General Public License" * 2
        + " "
        + samples.prose(1, 200_000)
        + " Apache-License",
        "cc by " * 3000,
    ]
    rows = samples.with_edge_case_rows(texts) + samples.read_rows(
        data_dir, "documents", "doc_id", "text"
    )
    actual = jobs.license_findings(
        spark, samples.write(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [expected_license_findings(doc_id, text or "") for doc_id, text in rows],
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_edited_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    edited = BSD_TEXT.replace("binary forms,", "binary forms, for any use,").replace(
        "permitted ", ""
    )
    fragmented = " ".join(
        f"{part} {samples.prose(2, 40)}" for part in BSD_TEXT.split(",")
    )
    texts = [
        f"two words {BSD_TEXT}",
        f"two words {edited}",
        f"{BSD_TEXT} {BSD_TEXT}",
        BSD_TEXT[:60],
        fragmented,
    ]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, enumerate(texts)), "doc words label spans n_words"
    )
    spans = {row.doc_id: row.spans for row in licenses.scan(docs_df).collect()}
    assert [
        [(span.first_word, span.last_word, span.coverage) for span in spans[n]]
        for n in range(5)
    ] == [
        [(2, 22, 1.0)],
        [(2, 24, 20 / 21)],
        [(0, 20, 1.0), (21, 41, 1.0)],
        [],
        [],
    ]


def test_scan_handles_single_word_and_empty_templates(spark):
    templates = [licenses.Template("short", "WTFPL"), licenses.Template("blank", "--")]
    (row,) = licenses.scan(
        samples.documents(spark, [(1, "see wtfpl")]), templates
    ).collect()
    assert [(span.label, span.first_word) for span in row.spans] == [("short", 1)]


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, capsys):
    jobs.license_findings(spark, data_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
