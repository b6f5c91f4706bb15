"""Secret scanning with an incremental ledger of scanned texts.

Every text is a blob named by its SHA-256.  The ledger holds one row per blob
and rule version that was scanned; only unseen pairs are scanned, whatever
number of documents or historical versions carry the blob, and the findings are
joined back to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from widelab.llm.store import stored
from widelab.session import is_complete


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)
RULE_VERSION = "1"
FINDING = "array<struct<start:long,rank:int,kind:string,end:long>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches in code points, from the lengths of the matches and of the gaps between them."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(whole, F.length).alias("length"),
                         F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("value"))
    step = lambda state, p: F.struct(
        (state["at"] + p["gap"] + F.coalesce(p["length"], F.lit(0))).alias("at"),
        F.when(p["value"] >= rule.least, F.concat(state["found"], F.array(F.struct(
            (state["at"] + p["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
            (state["at"] + p["gap"] + p["length"]).alias("end"))))).otherwise(state["found"]).alias("found"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FINDING).alias("found"))
    # Most texts have no match, and a plain test is cheaper than taking them apart.
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step)["found"]).otherwise(F.array().cast(FINDING))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings of a text by start, then rule order."""
    return F.array_sort(F.concat(*[_spans(text, rule, i) for i, rule in enumerate(rules)]))


def scan(documents: DataFrame, text: str = "text", ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
         version: str = RULE_VERSION) -> tuple[DataFrame, DataFrame]:
    """Documents with ``blob`` and ``findings``, and the ledger rows (blob, version, findings) that are new.

    ``ledger`` holds earlier calls' new rows; rows that two calls both added count
    once.  Null texts count as empty.  The
    input's columns stay; ``blob`` and ``findings`` are replaced if it has them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    named = documents.drop("blob", "findings").withColumn("blob", F.unhex(F.sha2(body, 256)))
    blobs = named.select("blob", body.alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("version") == version).dropDuplicates(["blob"])
        blobs = blobs.join(seen.select("blob"), "blob", "left_anti")
    new = stored(blobs.dropDuplicates(["blob"]).select(
        "blob", F.lit(version).alias("version"), find_secrets(F.col("text"), rules).alias("findings")), "secret-ledger")
    known = new if ledger is None else new.unionByName(seen.select("blob", "version", "findings"))
    found = known.where(F.size("findings") > 0).select("blob", "findings")
    joined = named.join(found, "blob", "left")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(FINDING))), new


def scan_with_ledger(documents: DataFrame, path: str | None, text: str = "text") -> DataFrame:
    """Documents with ``blob`` and ``findings``; the ledger at ``path`` is read and gains what it lacked.

    Jobs that run at once may both scan and add a text; it counts once.  Without
    a path every distinct text is scanned.
    """
    if path is None:
        return scan(documents, text)[0]
    spark = documents.sparkSession
    found, new = scan(documents, text, spark.read.parquet(path) if is_complete(spark, path) else None)
    new.write.mode("append").parquet(path)
    return found


def redact(text: Column, findings: Column) -> Column:
    """The text with each found span replaced by its kind in brackets; overlapping spans are replaced once."""
    step = lambda state, f: F.when(f["start"] >= state["at"], F.struct(
        f["end"].alias("at"), F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int")),
                                       F.lit("["), f["kind"], F.lit("]")).alias("out"))).otherwise(
        F.struct(F.greatest(state["at"], f["end"]).alias("at"), state["out"].alias("out")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    finish = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(findings, start, step, finish))


def document_secrets(documents: DataFrame, ledger: str | None = None) -> DataFrame:
    """Counts and spans of the secrets in every document; texts in the ledger at that path are not scanned again."""
    found = scan_with_ledger(documents.select("doc_id", "text"), ledger)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
