"""Quality rules for texts, and lines that a host repeats on many documents.

Menus, notices and footers stand on many documents of one host. Every line is
normalised and hashed, the distinct texts that hold it are counted by host, and
lines above the limits are taken out. A document that keeps too little is
rejected, as is one that fails the rules on its own words, before or after that.

Only DataFrame functions are used. Documents with equal texts count once, so a page
that was merely copied does not make its own lines look like a footer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.session import new_workspace

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words of a window that may not repeat inside a text.
WINDOW = 5

#: A text needs this many words.
MIN_WORDS = 10
#: Percentage of a text's words that may lie in repeated windows.
MAX_REPEATED = 20
#: A line goes if more distinct texts of its host hold it than both limits allow:
#: a number, and a percentage of the host's distinct texts.
LINE_TEXTS, LINE_PERCENT = 10, 1
#: Percentage of its characters that a document must keep.
MIN_KEPT = 30


def normalised(line: Column) -> Column:
    """Lower case, numbers as 0, no spaces around."""
    return F.lower(F.trim(F.regexp_replace(line, "[0-9]+", "0")))


def fingerprint(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def windows_that_repeat(df: DataFrame, hashes: str, name: str) -> DataFrame:
    """Adds the number of words that lie in a window found twice or more. Windows of
    one text are compared by 64-bit hashes."""
    h = F.col(hashes)
    window = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    n = F.size(hashes) - (WINDOW - 1)
    df = df.withColumn("_w", F.when(n > 1, F.slice(window, 1, F.greatest(n, F.lit(0)))))
    # Few texts repeat a window: only theirs are sorted.
    repeats = F.size(F.array_distinct("_w")) < F.size("_w")
    df = df.withColumn("_w", F.when(repeats, F.sort_array(F.transform("_w", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    w = F.col("_w")
    twice = F.transform(w, lambda x, k: F.when((x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"]), x["i"]))
    df = df.withColumn("_w", F.sort_array(F.array_compact(twice)))
    at = F.col("_w")
    new = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
    count = F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn(name, F.coalesce(count, F.lit(0).cast("long"))).drop("_w")


def text_measures(df: DataFrame) -> DataFrame:
    """Replaces the column `text` by n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words."""
    kept = [c for c in df.columns if c != "text"]
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    df = df.select(
        *kept,
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    total = F.aggregate("_words", F.lit(0).cast("long"), lambda n, x: n + F.char_length(x))
    df = df.select(
        *kept, "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_words").cast("long").alias("n_words"), total.alias("word_chars"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"),
    )
    df = windows_that_repeat(df, "_hashes", "n_repeat_words")
    return df.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_rows(texts: DataFrame) -> DataFrame:
    """One row for each line with a word of each distinct text: host, text (its
    fingerprint), at, line (a hash) and n_chars."""
    # The fingerprint stands before the lines, else it is computed for each of them.
    marked = texts.select("host", fingerprint(F.col("text")).alias("fingerprint"), F.split("text", "\n").alias("lines"))
    each = marked.select("host", F.col("fingerprint").alias("text"), F.posexplode("lines").alias("at", "line")).where(F.col("line").rlike(WORD))
    return each.select("host", "text", "at", F.xxhash64(normalised(F.col("line"))).alias("line"), F.char_length("line").alias("n_chars")).distinct()


def common_lines(lines: DataFrame) -> DataFrame:
    """(host, line) above both limits."""
    held = lines.select("host", "text", "line").distinct()
    texts = lines.select("host", "text").distinct().groupBy("host").agg(F.count("*").alias("of"))
    counts = held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > LINE_TEXTS)
    return counts.join(texts, "host").where(F.col("n") * 100 > F.col("of") * LINE_PERCENT).select("host", "line")


def without_common_lines(texts: DataFrame, common: DataFrame) -> DataFrame:
    """Adds ``left``, the text without the lines in ``common`` (host, line), and
    n_line_chars, the characters of the lines taken out."""
    # A common line is on more than LINE_PERCENT of its host's texts, so a host has at
    # most 100 / LINE_PERCENT times as many of them as a mean text has lines.
    hosts = common.groupBy("host").agg(F.collect_set("line").alias("_common"))
    lines = F.split("text", "\n")
    line_hash = lambda x: F.when(x.rlike(WORD), F.xxhash64(normalised(x)))
    df = texts.join(hosts, "host", "left").withColumn("_found", F.when(F.col("_common").isNotNull(), F.array_intersect("_common", F.transform(lines, line_hash))))
    is_common = lambda x: F.coalesce(F.array_contains("_found", line_hash(x)), F.lit(False))
    some = F.size("_found") > 0
    gone = F.aggregate(F.filter(lines, is_common), F.lit(0).cast("long"), lambda n, x: n + F.char_length(x))
    return df.select(
        *texts.columns,
        F.when(some, F.array_join(F.filter(lines, lambda x: ~is_common(x)), "\n")).otherwise(F.col("text")).alias("left"),
        F.when(some, gone).otherwise(F.lit(0).cast("long")).alias("n_line_chars"),
    )


def fails(words: Column, repeated: Column) -> Column:
    return (words < MIN_WORDS) | (repeated * 100 > words * MAX_REPEATED)


def judge_quality(documents: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the measures of `text_measures`, n_line_chars (characters in lines
    that the host repeats), base_failed, kept, and the text without these lines, for
    each row.

    A text fails by its own words if it has fewer than MIN_WORDS, or more than
    MAX_REPEATED percent of them in repeated windows. Otherwise common lines are taken
    out, and it is kept if MIN_KEPT percent of its characters are left and what is left
    passes the same rules. Null texts count as empty, and empty ones fail. Rows without
    a host share one. Rows with equal host and text get equal results, whatever their
    doc_id; other columns are ignored.
    """
    folder = new_workspace(documents.sparkSession, "line-quality")
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    line_rows(texts).write.parquet(f"{folder}/lines")
    common_lines(spark.read.parquet(f"{folder}/lines")).write.parquet(f"{folder}/common")
    cleaned = without_common_lines(texts, spark.read.parquet(f"{folder}/common")).withColumn("n_chars", F.char_length("text").cast("long"))

    # Texts that lost no line are measured once.
    lost = F.col("n_line_chars") > 0
    rest = text_measures(cleaned.withColumns({"whole": F.col("text"), "text": F.when(lost, F.col("left")).otherwise(F.lit(""))}))
    rest = rest.select("doc_id", "left", "n_line_chars", "n_chars", F.col("whole").alias("text"), (lost & fails(F.col("n_words"), F.col("n_repeat_words"))).alias("rest_fails"))
    failed = fails(F.col("n_words"), F.col("n_repeat_words"))
    full = (F.col("n_chars") - F.col("n_line_chars")) * 100 >= F.col("n_chars") * MIN_KEPT
    return text_measures(rest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_line_chars",
        failed.alias("base_failed"), (~failed & full & ~F.col("rest_fails")).alias("kept"), F.col("left").alias("text"),
    )
