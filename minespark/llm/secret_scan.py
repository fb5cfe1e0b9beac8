"""Incremental secret scanning with results cached per blob.

Each file version is identified by its content hash. The result store records which rule versions have scanned
each blob and where they matched, so a new commit requires scanning only its new blobs, and a new or edited rule
requires running only that rule. The store holds match offsets, never the secrets themselves.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from minespark.llm.batches import annotate, named, sanitise_text, unique_column_name
from minespark.llm.blobs import content_hash, row_key, with_text
from minespark.operators.skew import skew_join
from minespark.sources.filesystem import list_names, publish_text
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

_MATCHES = "matches array<struct<rule: string, start: bigint, end: bigint>>"
_ENTRIES = f"blob binary, rules array<string>, {_MATCHES}"
_FINDINGS = "array<struct<start: bigint, rule: int, kind: string, end: bigint>>"
_COMMITTED = ".committed"


@dataclass(frozen=True)
class Rule:
    """A rule reporting leftmost, non-overlapping ``pattern`` matches whose ``group`` meets length and entropy minimums.

    The pattern must be valid in both Python and RE2, so lookarounds are unsupported. Character classes and case
    folding are ASCII-only. ``min_entropy`` is in bits per character. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """Hash of the rule definition, so editing a rule invalidates its cached results."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match.group(self.group) or ""
            if len(value) >= self.min_length and (
                not self.min_entropy or _entropy(value) >= self.min_entropy
            ):
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of some common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", min_entropy=3.0),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}", min_entropy=3.0),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("bearer", r"Bearer ([A-Za-z0-9+/_.=-]{20,})", group=1, min_entropy=3.5),
    Rule("url_password", r"://[A-Za-z0-9_.%-]+:[A-Za-z0-9_.%+!$*~-]{4,}@"),
)


class ScanResultStore:
    """A directory of scan results. Each update appends one segment, which becomes visible only once committed."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per committed ``blob`` scan, with the versions of the ``rules`` run and their ``matches``."""
        markers = [
            name
            for name in list_names(self.spark, self.folder)
            if name.endswith(_COMMITTED)
        ]
        if not markers:
            return create_small_dataframe(self.spark, [], _ENTRIES)
        segment_paths = (
            f"{self.folder}/{name.removesuffix(_COMMITTED)}" for name in markers
        )
        return self.spark.read.schema(_ENTRIES).parquet(*segment_paths)

    def scan(
        self,
        versions: DataFrame,
        path: Sequence[str] = ("doc_id",),
        text: str = "text",
        findings: str = "findings",
    ) -> DataFrame:
        """Scan uncached blob/rule pairs and return every row of ``versions`` with a ``findings`` column.

        ``path`` names the columns that locate a version, such as file and commit; their values may be null or
        duplicated. Each finding has ``start`` and ``end`` offsets in code points (end exclusive), a ``kind``, and
        the index of its ``rule`` in the rule list. Findings are sorted by start, then rule. Null text is treated
        as empty and has no findings. An input column with the name given in ``findings`` is replaced.
        """
        self._record(versions, path, text)
        blob_col = unique_column_name(versions, "blob")
        result_col = unique_column_name(versions, "found")
        blob_findings = materialize(self._findings(), "findings").toDF(
            blob_col, result_col
        )
        joined = skew_join(
            versions.withColumn(blob_col, content_hash(text)),
            blob_findings,
            blob_col,
            "left",
        )
        return joined.withColumn(
            findings, coalesce(result_col, array().cast(_FINDINGS))
        ).drop(blob_col, result_col)

    def _record(self, versions: DataFrame, path: Sequence[str], text: str) -> None:
        blobs = versions.groupBy(content_hash(text).alias("blob")).agg(
            F.min(row_key(path)).alias("holder")
        )
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        missing_rules = array_except(
            lit([rule.version for rule in self.rules]), coalesce("seen", array())
        )
        pending = blobs.join(applied_rules, "blob", "left").select(
            "blob", "holder", missing_rules.alias("rules")
        )
        # Materialize first so Spark has size statistics and avoids shuffling the text when few blobs are pending.
        pending = materialize(pending.filter(size("rules") > 0), "unseen")
        if pending.isEmpty():
            return
        inputs = with_text(pending, versions, path, text)
        segment_path = f"{self.folder}/segment-{uuid4().hex}"
        results = annotate(
            inputs,
            struct("text", "rules"),
            _MATCHES,
            partial(_match_rules, self.rules),
            ["blob", "rules"],
        )
        results.write.parquet(segment_path)
        publish_text(self.spark, segment_path + _COMMITTED, "")

    def _findings(self) -> DataFrame:
        """Return findings per blob for the current rules. Matches from old rules stay stored but are not reported."""
        matches = self.entries().select("blob", inline("matches"))
        rule_idx = (
            array_position(lit([rule.version for rule in self.rules]), col("rule")) - 1
        ).cast("int")
        kind = get(lit([rule.kind for rule in self.rules]), rule_idx)
        finding = struct("start", rule_idx.alias("rule"), kind.alias("kind"), "end")
        return (
            matches.filter(rule_idx >= 0)
            .groupBy("blob")
            .agg(sort_array(collect_set(finding)).alias("findings"))
        )


def redact(
    text: str = "text", findings: str = "findings", mask: str = "[SECRET]"
) -> Column:
    """Replace each finding in the text with ``mask``, merging overlaps. Text without findings is unchanged."""

    @arrow_udf("string")
    def apply_mask(texts: pa.Array, finding_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), finding_lists.to_pylist(), strict=True)
        return pa.array(
            [
                doc and mask.join(_unredacted_segments(doc, spans))
                for doc, spans in rows
            ],
            pa.string(),
        )

    # Send only the few texts with findings to the Python worker.
    has_findings = size(named(findings)) > 0
    return coalesce(
        apply_mask(when(has_findings, sanitise_text(text)), named(findings)),
        named(text),
    )


def _unredacted_segments(text: str, findings: list[dict]) -> Iterator[str]:
    offset = 0
    for finding in findings:
        if finding["start"] >= offset:
            yield text[offset : finding["start"]]
        offset = max(offset, finding["end"])
    yield text[offset:]


def _match_rules(rules: Sequence[Rule], work: pa.StructArray) -> list:
    """Prefilter texts with RE2 in linear time, then extract spans for pending rules from only the matching texts."""
    texts, pending_rules = work.flatten()
    matches = [[] for _ in range(len(work))]
    for rule in rules:
        version = rule.version
        for row_idx in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            if version in pending_rules[row_idx].as_py():
                matches[row_idx] += [
                    (version, start, end)
                    for start, end in rule.spans(texts[row_idx].as_py())
                ]
    return [matches]


def _entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )
