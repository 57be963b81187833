"""Secrets in every version of every file, each content scanned once per rule.

Contents are addressed by their SHA-256. A ledger in shared storage records
which rules have seen which content and what they found, so copies, files that
moved and versions known from earlier runs cost no scan, and a new or changed
rule runs over old contents without repeating the others. Findings are joined
back to every path that ever held the content.

A ledger row is complete in itself: what an interrupted run has stored stays
right, and the next run scans the rest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.sources.snapshots import exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose checked group is long enough."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII

    @property
    def version(self) -> str:
        """Changes with everything that the rule finds."""
        return f"{self.kind}:{hashlib.sha256(repr((self.pattern, self.group, self.least, self.flags)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in re.finditer(self.pattern, text, self.flags):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


PLAIN = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
"""Assigned passwords and tokens, cloud access keys, long hexadecimal strings."""

STRUCTURED = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]*-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
    Rule("signed_token", r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+"),
    Rule("login_url", r"(?<=://)[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
)
"""Private key blocks, signed web tokens, names and passwords within addresses."""

RULES = PLAIN + STRUCTURED

LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:long,end:long>>"


def _scan(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run on each text (column 1) the rule versions it still lacks (column 2)."""
    by_version = {rule.version: rule for rule in rules}
    finding = pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"rule": version, "start": start, "end": end} for version in lacking.as_py() for start, end in by_version[version].spans(text.as_py())]
                for text, lacking in zip(batch.column(1), batch.column(2), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found, pa.list_(finding))], names=["blob", "rules", "findings"]
            )

    return run


def scan_history(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """Find secrets in all versions of all files; ``ledger`` is a folder that this job extends.

    ``versions`` has one row per path and version. Returns path, blob (SHA-256
    of the content) and findings (kind, start, end; in code points, end
    exclusive; by start, then in the order of the rules), one row per input
    row. NULL counts as an empty text. Rows without a path and repeated rows
    are kept as they come.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])

    # Copies are dropped within each task first, so a content that fills a third of all rows is sent once per task.
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("lacking", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("lacking", wanted)
    unseen = blobs.where(F.size("lacking") > 0).select("blob", "text", "lacking")
    unseen.mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)

    place = {rule.version: (i, rule.kind) for i, rule in enumerate(rules)}
    order = F.create_map(*[F.lit(x) for version, (i, _) in place.items() for x in (version, i)])
    kinds = F.array(*[F.lit(kind) for _, kind in place.values()])
    # Contents without findings are most of them and need no join.
    found = spark.read.schema(LEDGER).parquet(ledger).where(F.size("findings") > 0).select("blob", F.explode("findings").alias("f"))
    found = found.where(F.col("f.rule").isin(*place)).distinct()
    found = found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("f.start", order[F.col("f.rule")].alias("rank"), "f.end"))).alias("found"))
    keyed = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob")).join(found, "blob", "left")
    findings = F.transform("found", lambda f: F.struct(kinds[f["rank"]].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return keyed.select("path", "blob", F.coalesce(findings, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("findings"))
