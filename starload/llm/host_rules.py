"""Quality rules for documents, judged per document and per host.

A document fails on its own when it is too short or repeats itself too much.
Hosts whose documents fail often are distrusted as a whole: the failure rate of
each host is shrunk towards the corpus with a beta prior estimated from all
hosts, so that a host with few documents is not judged by chance, and every
document of a host whose shrunk rate is too high is rejected as well.

Everything is computed with built-in functions inside the JVM. Texts are
measured in place, one row at a time; only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import free_name, small_side, table
from starload.session import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
BROADCAST_HOSTS = 100_000

SPACE = r"[\\x20\\x09-\\x0D]+"

# Each step names arrays that the next one uses several times, so that Spark evaluates them once.
_WORDS = rf"array_remove(split(text, '{SPACE}'), '')"
# The bits that a position in the text needs; the upper bits of a key hold the window's hash.
# Never null, as Spark sorts arrays of such numbers much faster.
_LOW = "coalesce(shiftleft(1L, cast(ceil(log2(size(words) + 1)) as int)) - 1, 0L)"
# Every window's hash and position in one number: sorting brings equal windows together.
_KEYS = """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
    (w, i) -> (xxhash64(w, get(words, i + 1), get(words, i + 2)) & high) | i))"""
_REPEATED = """sort_array(transform(
    filter(keys, (k, i) -> (k ^ get(keys, i - 1)) between 0 and low or (k ^ get(keys, i + 1)) between 0 and low),
    k -> k & low))"""
_COVERED = """aggregate(transform(repeated, (p, i) -> least(3, coalesce(get(repeated, i + 1) - p, 3))),
    0L, (total, n) -> total + n)"""
_LINES = rf"filter(split(text, '\\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"


def measure(docs: DataFrame, text: str = "text", into: str = "rules") -> DataFrame:
    """Add a struct column ``into`` with the measures of every whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in three-word windows found twice or more;
    ``base_failed``. Null and empty texts have no words and fail. All other
    columns and every row are kept; a column named ``into`` is replaced.

    Windows are compared by the bits of a 64-bit hash that positions leave free:
    54 in a text of a thousand words, 44 in one of a million.
    """
    kept = [docs[c] for c in docs.columns if c.lower() != into.lower()]
    steps = docs.select(F.struct(*kept).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    steps = steps.select("row", "text", F.expr(_WORDS).alias("words"), F.expr(_LINES).alias("lines"))
    counts = MEASURES[:4]
    steps = steps.select(
        "row",
        "words",
        F.expr("size(words)").cast("long").alias("n_words"),
        F.expr("length(array_join(words, ''))").cast("long").alias("word_chars"),
        F.expr("length(regexp_replace(text, '[^#*$%&|<>]+', ''))").cast("long").alias("n_symbols"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr(_LOW).alias("low"),
    )
    steps = steps.select("row", "words", *counts, "low", F.expr("~low").alias("high"))
    steps = steps.select("row", *counts, "low", F.expr(_KEYS).alias("keys"))
    steps = steps.select("row", *counts, F.expr(_REPEATED).alias("repeated"))
    steps = steps.select("row", *counts, F.expr(_COVERED).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return steps.select("row.*", F.struct(*counts, "n_repeat_words", failed.alias("base_failed")).alias(into))


def host_rates(measured: DataFrame, host: str, rules: str = "rules") -> DataFrame:
    """Documents, failures and shrunk failure rate of every host; rows without a host belong to none.

    The prior is a beta distribution with the mean of the hosts' rates and the
    variance that remains after taking out each host's sampling noise.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.count_if(F.col(rules)["base_failed"]).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    noise = (mean or 0) * (1 - (mean or 0)) * (noise or 0)
    between = max((spread or 0) - noise, 1e-4)
    strength = max((mean or 0) * (1 - (mean or 0)) / between - 1, 1.0)
    shrunk = (F.col("n_failed") + strength * (mean or 0)) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk)


def with_verdicts(measured: DataFrame, host: str, rules: str = "rules", into: str = "kept") -> DataFrame:
    """Add the verdict ``into``: neither the document nor its host failed.

    ``measured`` is read twice, so it should be a stored table. Documents
    without a host are judged on their own.
    """
    bad = host_rates(measured, host, rules).where(F.col("failure_rate") > MAX_HOST_FAILURE_RATE)
    bad = small_side(bad.select(F.col("host").alias("bad_host")), BROADCAST_HOSTS)
    others = [F.col(f"m.`{c}`") for c in measured.columns if c.lower() != into.lower()]
    joined = measured.alias("m").join(bad, F.col(f"m.`{host}`") == F.col("bad_host"), "left")
    return joined.select(*others, (~F.col(f"m.`{rules}`")["base_failed"] & F.col("bad_host").isNull()).alias(into))


def passing_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the columns of ``docs``."""
    rules, kept = free_name(docs, "rules"), free_name(docs, "kept")
    judged = with_verdicts(stored(measure(docs, text, rules), "host-rules"), host, rules, kept)
    return judged.where(F.col(kept)).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs).drop("text"), "host-rules")
    return with_verdicts(measured, "source").select("doc_id", *(f"rules.{m}" for m in MEASURES), "kept")
