"""Quality rules judged per document and per host.

Every document is measured by itself (length, symbols, repetition). Rule
failures are then counted per host, each host's failure rates are shrunk
towards those of all hosts with a beta prior fitted to the hosts themselves,
and a host is rejected with all its documents if a shrunken rate stays too
high. A host with few documents thus needs more evidence than a large one. At
all other hosts, documents with too many symbols or repeated lines are rejected
by themselves; the more often a host fails such a rule, the stricter it is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import GAP, let, stage, window_hashes, words

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_HOST_RATE = 0.5
# Bounds of the prior's weight, in documents.
PRIOR_WEIGHT = (1.0, 1e6)
RULES = ("too_short", "repetitive", "symbols", "repeated_lines")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(tokens: Column, width: int = REPEAT_WIDTH) -> Column:
    """How many words lie in a run of `width` words that occurs twice or more in the text."""

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def repeated_starts(ordered: Column) -> Column:
        def repeats(window: Column, i: Column) -> Column:
            before = F.get(ordered, F.greatest(i - 1, F.lit(0)))
            return same(window, F.get(ordered, i + 1)) | ((i > 0) & same(window, before))

        return F.sort_array(F.transform(F.filter(ordered, repeats), lambda window: window["at"]))

    def covered(starts: Column) -> Column:
        def step(at: Column, i: Column) -> Column:
            return F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width)))

        return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(F.sort_array(placed), repeated_starts), covered)
        )

    return let(window_hashes(tokens, width), count)


def measure(text: Column) -> Column:
    """Struct of the MEASURES of one text; a null text counts as empty.

    word_chars are the characters inside words, n_dup_lines the lines with a
    word that equal an earlier line, n_repeat_words the words in runs of eight
    that occur twice or more.
    """
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = let(words(full), lambda w: F.struct(F.size(w).alias("all"), repeated_words(w).alias("repeated")))
    found = {
        "word_chars": F.length(F.regexp_replace(full, GAP, "")),
        "n_symbols": F.length(full) - F.length(F.translate(full, SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }

    def collect(w: Column) -> Column:
        every = found | {"n_words": w["all"], "n_repeat_words": w["repeated"]}
        return F.struct(*(every[name].cast("long").alias(name) for name in MEASURES))

    return let(by_word, collect)


def failures(m: Column, symbols_rate: Column | None = None, repeated_lines_rate: Column | None = None) -> dict[str, Column]:
    """Which of the RULES a measured document breaks.

    With a host's failure rates the limits for symbols and repeated lines are
    lower by that share. A document without either never breaks them.
    """

    def limit(length: Column, rate: Column | None) -> Column:
        return length if rate is None else length * (1 - rate)

    return {
        "too_short": m["n_words"] < MIN_WORDS,
        "repetitive": 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
        "symbols": 3 * m["n_symbols"] > limit(m["word_chars"], symbols_rate),
        "repeated_lines": 3 * m["n_dup_lines"] > limit(m["n_words"], repeated_lines_rate),
    }


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: n_docs, the shrunken failure rate of each rule, and rejected.

    measured has columns host and m (see measure). Documents without a host
    form one host, null. The prior of each rule is fitted by moments: the less
    hosts differ beyond what their sizes explain, the more each is pulled to
    the common rate.
    """
    broken = measured.select("host", *(ok.cast("int").alias(name) for name, ok in failures(F.col("m")).items()))
    hosts = broken.groupBy("host").agg(F.count("*").alias("n_docs"), *(F.sum(r).alias(r) for r in RULES))
    hosts = stage(hosts, "hosts")
    rate = {r: F.col(r) / F.col("n_docs") for r in RULES}
    moments = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("n_docs").alias("docs"),
        *(F.sum(r).alias(r) for r in RULES),
        *(F.sum(F.col(r) * rate[r]).alias(f"{r}_square") for r in RULES),
    ).first()
    out = {}
    for r in RULES:
        docs = moments["docs"] or 1
        mean = (moments[r] or 0) / docs
        spread = (moments[f"{r}_square"] or 0) / docs - mean**2
        beyond = spread - mean * (1 - mean) * moments["hosts"] / docs
        weight = mean * (1 - mean) / beyond - 1 if beyond > 0 else PRIOR_WEIGHT[1]
        weight = min(max(weight, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1])
        out[f"{r}_rate"] = (F.col(r) + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    rejected = F.greatest(*out.values()) > max_rate
    return hosts.select("host", "n_docs", *(c.alias(name) for name, c in out.items()), rejected.alias("rejected"))


def judge(
    docs: DataFrame,
    host: str = "source",
    max_rate: float = MAX_HOST_RATE,
    carry: list[str] | None = None,
    staged: bool = True,
) -> DataFrame:
    """docs with one more column, judged: the MEASURES, base_failed and kept.

    Every input row gives one row with the columns in carry (all unless given).
    A document is kept if it passes the base rules (at least 20 words, at most
    30 % of them repeated) and those for symbols and repeated lines, as strict
    as its host's failure rates ask for, and its host isn't rejected. An input column named
    judged is replaced. If staged, the measured rows are written to the shared
    folder before they are counted by host; else texts are measured twice,
    which costs less room when they are carried along.
    """
    carried = [c for c in (docs.columns if carry is None else carry) if c != "judged"]
    rows = F.struct(*carried).alias("row") if carried else F.struct(F.lit(None).alias("none")).alias("row")
    measured = docs.select(rows, F.col(host).alias("host"), measure(F.col("text")).alias("m"))
    if staged:
        measured = stage(measured, "measured")
    verdicts = host_verdicts(measured, max_rate).select(F.col("host").alias("of_host"), "symbols_rate", "repeated_lines_rate", "rejected")
    verdicts = stage(verdicts, "verdicts")
    broken = failures(F.col("m"), F.col("symbols_rate"), F.col("repeated_lines_rate"))
    failed = broken["too_short"] | broken["repetitive"]
    kept = ~(failed | broken["symbols"] | broken["repeated_lines"] | F.col("rejected"))
    judged = F.struct(*(F.col("m")[x].alias(x) for x in MEASURES), failed.alias("base_failed"), kept.alias("kept"))
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    return joined.select(*(F.col("row")[c].alias(c) for c in carried), judged.alias("judged"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs, staged=False).where("judged.kept").select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the base rules, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(docs, carry=["doc_id"]).select("doc_id", "judged.*")
