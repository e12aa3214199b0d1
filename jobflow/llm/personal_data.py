"""Find personal data by fixed patterns and a classifier trained without labels.

Patterns find mail addresses, IP addresses, payment cards and phone numbers.
Further candidates are tokens that mix letters and digits, such as passwords and
access keys. A pattern, a word list and the context vote on each one.
Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and a logistic model learns from the resulting
probabilities which candidates are secrets. All text work is SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Patterns by kind, in the order in which spans with one start are listed. The
#: guards before a match keep long runs of one character class linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = "secret"
#: Whole tokens of 8 characters or more with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{8,}+"
#: Words that introduce a secret.
SECRET_WORDS = ["password", "passwd", "pwd", "passphrase", "secret", "token", "key", "credential", "auth", "bearer", "pin", "login"]
#: Characters before a candidate that its context is taken from.
CONTEXT = 24


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def spans(text: Column, pattern: str) -> Column:
    """(start, end, value) of the leftmost non-overlapping matches, in code points.

    A match's text cannot stand earlier after the match before it, or the
    pattern would have matched there; so its first occurrence is the match.
    """
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, value: Column) -> Column:
        at = F.call_function("locate", value, text, state["next"])
        found = F.struct((at - 1).alias("start"), (at - 1 + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((at + F.length(value)).alias("next"), F.concat(state["found"], F.array(found)).alias("found"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.aggregate(values, F.struct(F.lit(1).alias("next"), empty.alias("found")), step)["found"]


def valid_spans(text: Column, pattern: str, rank: int, kind: str) -> Column:
    valid = F.filter(spans(text, pattern), lambda s: holds(kind, s["value"]))
    return F.transform(valid, lambda s: span(s, rank, kind))


def base_spans(text: Column) -> Column:
    """All pattern spans as (start, rank of the kind, end, kind), in order."""
    return F.array_sort(F.concat(*(valid_spans(text, p, rank, kind) for rank, (kind, p) in enumerate(PATTERNS.items()))))


def span(s: Column, rank: int, kind: str) -> Column:
    return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))


def candidates(text: Column, base: Column) -> Column:
    """Candidate spans outside the pattern spans, with the text before them."""
    free = F.filter(spans(text, CANDIDATE), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.transform(
        free,
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))).alias("before"),
        ),
    )


def votes(c: Column) -> dict[str, Column]:
    """1 for a secret, -1 against, 0 for no opinion."""
    listed = c["before"].rlike(rf"\b(?:{'|'.join(SECRET_WORDS)})\b")
    return {
        "pattern": F.when(c["value"].rlike("^[0-9a-f]{16,}$") | c["value"].rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]"), 1).when(c["value"].rlike("^[A-Za-z]+[0-9]{1,4}$"), -1).otherwise(0),
        "word_list": F.when(listed, 1).otherwise(0),
        "context": F.when(c["before"].rlike("[=:]\\s*[\"']?$"), 1).when(c["before"].rlike("[a-z,.] $"), -1).otherwise(0),
    }


def features(c: Column) -> dict[str, Column]:
    """Yes-no traits of a candidate that the classifier weighs."""
    return {
        "long": F.length(c["value"]) >= 16,
        "hex": c["value"].rlike("^[0-9a-f]+$"),
        "many_digits": F.length(digits(c["value"])) * 4 >= F.length(c["value"]),
        "assigned": c["before"].rlike("[=:]\\s*[\"']?$"),
        "quoted": c["before"].rlike("[\"']$"),
        "listed": c["before"].rlike(rf"\b(?:{'|'.join(SECRET_WORDS)})\b"),
    }


def estimate_reliability(rows: list[Row], labelers: list[str], rounds: int = 50) -> list[float]:
    """For each row of votes with its count, the probability that it marks a
    secret: naive Bayes with hidden classes, fitted by expectation-maximisation
    from a majority vote."""
    chance = [min(0.9, max(0.1, 0.5 + 0.2 * sum(r[x] for x in labelers))) for r in rows]
    for _ in range(rounds):
        weight = [sum(r["count"] * (p if y else 1 - p) for r, p in zip(rows, chance)) + 1 for y in (0, 1)]
        rate = {
            (x, v, y): (sum(r["count"] * (p if y else 1 - p) for r, p in zip(rows, chance) if r[x] == v) + 1) / (weight[y] + 3)
            for x in labelers for v in (-1, 0, 1) for y in (0, 1)
        }
        odds = [math.log(weight[1] / weight[0]) + sum(math.log(rate[x, r[x], 1] / rate[x, r[x], 0]) for x in labelers) for r in rows]
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return chance


def fit_classifier(rows: list[Row], chance: list[float], names: list[str], steps: int = 500) -> list[float]:
    """Logistic weights, the constant first, for rows of traits with counts."""
    weights, total = [0.0] * (len(names) + 1), sum(r["count"] for r in rows) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for r, p in zip(rows, chance):
            x = [1.0, *(float(r[n]) for n in names)]
            gap = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - p
            slope = [s + r["count"] / total * gap * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def train_secret_classifier(documents: DataFrame) -> Column | None:
    """A function of a candidate: its log odds of being a secret, learned from all
    candidates of the corpus. The driver only sees how often each of a fixed
    number of combinations of votes and traits occurs."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.where(F.col("text").rlike(CANDIDATE)).select(F.explode(candidates(text, base_spans(text))).alias("c"))
    given, traits = votes(F.col("c")), features(F.col("c"))
    rows = found.select(*(v.alias(k) for k, v in {**given, **traits}.items())).groupBy(*given, *traits).count().collect()
    weights = fit_classifier(rows, estimate_reliability(rows, list(given)), list(traits)) if rows else [-1.0] + [0.0] * len(traits)

    def log_odds(c: Column) -> Column:
        return sum((F.lit(w) * x.cast("double") for w, x in zip(weights[1:], features(c).values())), F.lit(weights[0]))

    return log_odds


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, text, and `base` and `spans`: arrays of (start, rank, end, kind).

    `base` has the spans of the fixed patterns, `spans` those and the secrets.
    Starts and ends count code points, the end is exclusive. A null text is
    empty. Each row is judged by itself, so repeated or null ids do no harm; other
    columns are ignored.
    """
    log_odds = train_secret_classifier(documents)
    text = F.coalesce(F.col("text"), F.lit(""))
    based = documents.select("doc_id", text.alias("text")).withColumn("base", base_spans(F.col("text")))
    secrets = F.filter(candidates(F.col("text"), F.col("base")), lambda c: log_odds(c) > 0)
    return based.withColumn("spans", F.array_sort(F.concat("base", F.transform(secrets, lambda s: span(s, len(PATTERNS), SECRET)))))


def count_spans(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in
    angle brackets; the other columns, and texts without any, stay as they are."""
    log_odds = train_secret_classifier(documents)
    text = F.col("text")
    base = base_spans(text)
    secrets = F.transform(F.filter(candidates(text, base), lambda c: log_odds(c) > 0), lambda s: span(s, len(PATTERNS), SECRET))

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["next"]
        gap = F.substring(text, state["next"] + 1, s["start"] - state["next"])
        return F.struct(
            F.greatest(s["end"], state["next"]).alias("next"),
            F.when(new, F.concat(state["done"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["done"]).alias("done"),
        )

    start = F.struct(F.lit(0).alias("next"), F.lit("").alias("done"))
    masked = F.aggregate(F.array_sort(F.concat(base, secrets)), start, step, lambda s: F.concat(s["done"], F.substring(text, s["next"] + 1, F.length(text))))
    return documents.withColumn("text", masked)
