import inspect
import json

import pytest

from minespark import cli
from tests.support import read_output_text

COMMANDS = [
    "response-counts in out",
    "partition-comparison in out --partitions 4",
    "salary-stats in out --weeks 50",
    "question-coverage in dictionary out",
    "load ratings in out",
    "itemsets in 10 out",
    "item-based train test out --neighbours 5 --least-similar",
    "factorization train test out --rank 3 --iterations 5 --regularisation 0.1 --seed 1",
    "text-kmeans in tfidf 5 20 out --input-format parquet",
    "user-kmeans in out --k 2 --iterations 5",
    "user-mixture in out --k 2",
    "user-bisecting in out --k 2",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    for argv in (command.split(), command.split(" --")[0].split()):
        arguments = vars(cli.build_parser().parse_args(argv))
        inspect.signature(arguments.pop("job")).bind("spark", **arguments)


def test_job_writes_report_and_rejects_existing_output_dir(spark, tmp_path, capsys):
    (tmp_path / "users").write_text(
        "".join(f'{{"user_id":"u{n}","review_count":{n}}}\n' for n in (0, 1, 10, 11))
    )
    command = ["user-bisecting", f"{tmp_path}/users", f"{tmp_path}/report", "--k", "2"]
    cli.main(command)
    clusters = [
        json.loads(line) for line in read_output_text(tmp_path / "report").splitlines()
    ]
    assert [(cluster["centre"], cluster["wssse"]) for cluster in clusters] == [
        (0.5, 1.0),
        (10.5, 1.0),
    ]
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "exists already" in capsys.readouterr().err
