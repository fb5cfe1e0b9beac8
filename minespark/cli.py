"""Command-line interface with one subcommand per job that builds a report from raw files."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from minespark.operators.als import AlsSettings
from minespark.operators.document_kmeans import FEATURES
from minespark.plans import als, baskets, ingest, itemcf, survey, text, users
from minespark.session import build_session
from minespark.sources.filesystem import exists
from minespark.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "input_path": {"help": "a file, a folder or a glob pattern"},
    "train_path": {"help": "CSV with a header: user, business, stars"},
    "test_path": {"help": "CSV with a header: user, business, stars"},
    "dictionary_path": {"help": "CSV with a header: column, question"},
    "kind": {"choices": list(ingest.LINE_PARSERS)},
    "output": {"help": "a folder that does not exist yet"},
    "support": {"type": int, "help": "the number of baskets that must contain a set"},
    "feature": {"choices": FEATURES},
    "clusters": {"type": int},
    "iterations": {"type": int},
    "--input-format": {"choices": text.INPUT_FORMATS},
    "--partitions": {"type": int},
    "--weeks": {"type": int, "help": "paid weeks per year"},
    "--neighbours": {"type": int},
    "--least-similar": {
        "action": "store_true",
        "help": "use the neighbours of lowest weight",
    },
    "--rank": {"type": int},
    "--iterations": {"type": int},
    "--regularisation": {"type": float},
    "--seed": {"type": int},
    "--k": {"type": int, "help": "the number of clusters"},
    "--cols": {"nargs": "+", "help": "the numeric fields to cluster by"},
    "--quoted": {"action": "store_true", "help": "words may stand in CSV quotes"},
    "--slots": {"type": int, "help": "hash the words into this many features"},
    "--model": {"help": "a folder to store the centroids and IDF weights in"},
    "model": {"help": "a folder that text-kmeans --model has filled"},
}


def _run_factorization(
    spark: SparkSession, train_path: str, test_path: str, output: str, **settings
) -> DataFrame:
    """Predict a test CSV by non-negative matrix factorisation; write predictions and an error report."""
    return als.run_factorization(
        spark, train_path, test_path, output, AlsSettings(**settings)
    )


_COMMANDS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "response-counts": (survey.run_response_counts, "input_path output"),
    "partition-comparison": (
        survey.run_partition_comparison,
        "input_path output --partitions",
    ),
    "salary-stats": (survey.run_salary_stats, "input_path output --weeks"),
    "question-coverage": (
        survey.run_question_coverage,
        "input_path dictionary_path output",
    ),
    "load": (ingest.run_load, "kind input_path output"),
    "itemsets": (baskets.run_frequent_itemsets, "input_path support output --quoted"),
    "item-based": (
        itemcf.run_item_based,
        "train_path test_path output --neighbours --least-similar",
    ),
    "factorization": (
        _run_factorization,
        "train_path test_path output --rank --iterations --regularisation --seed",
    ),
    "text-kmeans": (
        text.run_text_kmeans,
        "input_path feature clusters iterations output --input-format --slots --model",
    ),
    "text-assign": (text.run_text_assignment, "input_path model output --input-format"),
    "word-assign": (text.run_word_assignment, "input_path model output"),
    "user-kmeans": (users.run_user_kmeans, "input_path output --k --iterations --cols"),
    "user-mixture": (users.run_user_mixture, "input_path output --k --cols"),
    "user-bisecting": (users.run_user_bisecting, "input_path output --k --cols"),
    "user-hierarchy": (users.run_user_hierarchy, "input_path output --k --cols"),
    "user-line-kmeans": (users.run_user_line_kmeans, "input_path output --k"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="minespark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        # Suppress unspecified options so that the job's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("minespark").setLevel(logging.INFO)

    spark = build_session()
    if exists(spark, args["output"]):
        parser.error(f"{args['output']} exists already")
    start_time = time.perf_counter()
    with scratch_scope(spark):
        job(spark, **args).show()
    log.info("wrote %s in %.1f s", args["output"], time.perf_counter() - start_time)
