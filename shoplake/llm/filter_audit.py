"""How quality filters interact: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on the text alone, by letter; an empty text has no words.

    A: under 50 words. B: under 65 of 100 words distinct. C: over 5 of 100
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` members, n! times the weight of every coalition's value in the member's Shapley value.

    Coalitions are bit masks. Shapley values are the additive model that fits
    all coalitions best by least squares, each weighted by the Shapley kernel,
    under the constraint that the members' values add up to the whole. The
    normal equations are solved in rationals for all coalition values at once, so
    the weights are exact; times n!, they are whole numbers.
    """
    whole = 2**n - 1

    def kernel(s: int) -> Fraction:
        k = s.bit_count()
        return Fraction(n - 1, comb(n, k) * k * (n - k))

    if n == 1:
        return [[0, 1]]
    inner = range(1, whole)
    rows = []
    for i in range(n):
        left = [sum(kernel(s) for s in inner if s >> i & s >> j & 1) for j in range(n)] + [Fraction(1)]
        rows.append(left + [kernel(s) if 0 < s < whole and s >> i & 1 else Fraction(0) for s in range(whole + 1)])
    rows.append([Fraction(1)] * n + [Fraction(0)] * (whole + 1) + [Fraction(1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, fails, docs, good, toxic): documents by the set of filters A to E that they fail, as a bit mask.

    E: a smaller doc_id holds the same text. Only a text's documents under its
    smallest id pass E, so they are counted apart and taken off the rest; no join
    brings copies together, however many there are. Texts are equal when their
    SHA-256 is.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_filters(text).values())]
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"), sum(bits[1:], bits[0]).alias("fails"))
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["part", "fails", "good", "toxic"]
    rows = stored(rows.groupBy("same", "doc_id", *kind).agg(F.count("*").alias("n")), "filter-audit")  # read three times below

    by_id = rows.where("doc_id IS NOT NULL").groupBy("same", "doc_id").agg(F.collect_list(F.struct(*kind, "n")).alias("held"))
    first = by_id.groupBy("same").agg(F.min_by("held", "doc_id").alias("held")).select(F.inline("held"))
    passing = first.unionByName(rows.where("doc_id IS NULL").select(*kind, "n"))
    copied = F.col("fails") + 16
    signed = rows.select("part", copied.alias("fails"), "good", "toxic", "n").unionByName(passing)
    signed = signed.unionByName(passing.withColumns({"fails": copied, "n": -F.col("n")}))
    return signed.groupBy("part", "fails").agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_orders(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """``counts`` (part, fails, docs, good, toxic) to one row per part, order of the filters, and step.

    The removals of all coalitions of filters are tabulated once for each part.
    What a step removes is then the difference between two coalitions, and each
    filter's ``shapley`` is its removals summed over all orders, by the weights of
    :func:`shapley_weights`. The table of parts has one row each, whatever their
    documents.
    """
    n = len(filters)
    coalitions = range(2**n)

    def removed(column: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) != 0, F.col(column)).otherwise(0)) for s in coalitions])

    tables = counts.groupBy("part").agg(F.sum("docs").alias("all"), removed("docs").alias("docs"), removed("good").alias("good"), removed("toxic").alias("toxic"))
    shares = [sum((w * F.col("docs")[s] for s, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights(n)]
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = tables.withColumn("shares", F.array(*shares)).withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))

    def coalition(length: Column) -> Column:
        applied = F.substring("filter_order", F.lit(1), length)
        return sum((F.when(applied.contains(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))

    steps = steps.withColumns({"before": coalition(F.col("step") - 1), "after": coalition(F.col("step"))}).withColumn("own", F.col("after") - F.col("before"))

    def value(column: str, s: Column) -> Column:
        return F.get(column, s)

    here = value("docs", F.col("after")) - value("docs", F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - value("docs", F.col("after"))).alias("kept"),
        here.alias("removed"),
        (value("docs", F.col("own")) - here).alias("redundant"),
        (value("docs", F.lit(2**n - 1)) - value("docs", F.lit(2**n - 1) - F.col("own"))).alias("unique_fails"),
        (value("good", F.col("after")) - value("good", F.col("before"))).alias("good_lost"),
        (value("toxic", F.col("after")) - value("toxic", F.col("before"))).alias("toxic_lost"),
        F.get("shares", F.log2("own").cast("int")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """All 120 orders of five quality filters over ``docs`` (doc_id, text, ...), for every value of ``part``.

    Returns part, filter_order, step, and counts of documents: kept after the
    step, removed in it, redundant (failing its filter but gone before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed in it
    and labelled so in ``labels``: doc_id, quality, toxic), and the filter's shapley.

    NULL texts count as empty ones, and a NULL part as an empty string. Documents
    without a label are neither good nor toxic; of several labels for one id, any
    counts. Rows without a doc_id are no copies and make none, and neither do
    rows that repeat one id. An empty table gives no rows.
    """
    return audit_orders(failure_counts(docs, labels, part))
