"""Find credentials in texts through a ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its content (its blob).  The ledger, a Parquet folder,
records which rules have read which blob and what they found.  A scan reads only blobs that some rule has not seen, once
however many paths share them, and then joins the findings back to all paths.  Only built-in functions are used.

Null texts count as empty, and texts without a secret have an empty list of spans.  Rows that repeat a path each get
their own result.  Should two scans run at once, a blob may be recorded twice; its findings still count once.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER = "blob binary, rules array<string>, spans array<struct<start:int,place:int,end:int,kind:string,rule:string>>"


class Rule(NamedTuple):
    """Matches of ``pattern`` whose capture ``group`` has ``least`` characters or more (group 0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with the rule, so that a changed rule reads everything again."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}+"),
    Rule("hex", r"[0-9a-f]{16,}+"),
)


def pieces(text: Column, rule: Rule) -> Column:
    """For each match from left to right, the characters between it and the one before, its own, and those of the group."""
    lengths = lambda parts: F.transform(parts, lambda x: F.length(x))
    pattern = F.lit(rule.pattern)
    zipped = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)), lengths(F.regexp_extract_all(text, pattern, F.lit(0))),
                          lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))))
    named = F.transform(zipped, lambda z: F.struct(z["0"].alias("between"), z["1"].alias("found"), z["2"].alias("wanted")))
    return F.when(text.rlike(rule.pattern), named)


def spans(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob``, ``rules`` and ``spans`` for each row of ``blob``, ``missing`` and ``content``, read by the missing rules.

    A match starts after all that its text holds before it: one running sum over the pieces of each text and rule.
    Spans are given as code points from ``start`` to before ``end``.
    """
    seen = F.struct(F.lit(-1).alias("place"), F.array(F.struct(*[F.lit(0).alias(c) for c in ("between", "found", "wanted")])).alias("pieces"))
    read = [F.struct(F.lit(i).alias("place"), F.when(F.array_contains("missing", r.version), pieces(F.col("content"), r)).alias("pieces"))
            for i, r in enumerate(rules)]
    # Place -1 stands for the text itself, so that one without a match has a row too.
    cut = (contents.withColumn("row", F.monotonically_increasing_id()).select("row", "blob", "missing", F.explode(F.array(seen, *read)).alias("by"))
           .select("row", "blob", "missing", "by.place", F.posexplode("by.pieces").alias("at", "piece")).repartition("row"))
    before = Window.partitionBy("row", "place").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("piece.between") + F.col("piece.found")).over(before), F.lit(0)) + F.col("piece.between")
    of_rule = lambda values: F.get(F.array(*map(F.lit, values)), F.col("place"))
    span = F.struct(F.col("start").cast("int").alias("start"), "place", (F.col("start") + F.col("piece.found")).cast("int").alias("end"),
                    of_rule([r.kind for r in rules]).alias("kind"), of_rule([r.version for r in rules]).alias("rule"))
    long_enough = (F.col("place") >= 0) & (F.col("piece.wanted") >= of_rule([r.least for r in rules]))
    return (cut.withColumn("start", start).groupBy("row")
            .agg(F.first("blob").alias("blob"), F.first("missing").alias("rules"), F.collect_list(F.when(long_enough, span)).alias("spans"))
            .drop("row"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(versions: DataFrame, ledger: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Columns ``keep`` and ``spans``: what each version's content holds, by start, then order of the rules.

    Adds what it reads to ``ledger``, a folder that all executors reach.
    """
    spark = versions.sparkSession
    current = [r.version for r in rules]
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(F.struct(*keep).alias("path"), F.unhex(F.sha2(content, 256)).alias("blob"))
    one_path = addressed.groupBy("blob").agg(F.min("path").alias("path"))
    seen = (read_ledger(spark, ledger).groupBy("blob")
            .agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen")))
    unseen = (one_path.join(seen, "blob", "left")
              .withColumn("missing", F.array_except(F.lit(current), F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("missing") > 0).select("blob", "path", "missing"))
    contents = versions.select(F.struct(*keep).alias("path"), F.unhex(F.sha2(content, 256)).alias("blob"),
                               content.alias("content"))
    same_path = F.col("p.path").eqNullSafe(F.col("u.path"))
    to_scan = (contents.alias("p").join(unseen.alias("u"), (F.col("p.blob") == F.col("u.blob")) & same_path)
               .select("u.blob", "missing", "content"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,rule:string>>")
    spans(to_scan, rules).write.mode("append").parquet(ledger)
    findings = (read_ledger(spark, ledger).select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin(current))
                .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")))
    return (addressed.join(findings, "blob", "left")
            .select("path.*", F.coalesce("spans", none).alias("spans")))


def written(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
