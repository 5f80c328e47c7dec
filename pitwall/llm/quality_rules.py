"""Quality rules whose cutoffs are certified on labelled documents: few good documents are rejected, in every language.

Half of the labelled documents propose a scale for each signal, the other half is the holdout. All signals tighten
together, step by step, and each step's false rejections among the holdout's good documents are held against an exact
binomial bound. The steps of a stratum are tested in a fixed order up to the first failure, and the strata share the
error probability, so all certified limits hold at once with the stated confidence.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 3

#: Rates that grow as documents get worse: one count of :func:`with_counts` over another.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
#: Factors on the scales, from lenient to strict, in the order in which they are tested.
STEPS = tuple(round(3 * 0.85**i, 3) for i in range(16))
#: The scale of a signal is the rate that this share of the proposing good documents does not exceed.
SCALE_SHARE = 0.99
#: The smallest scale: signals that good documents never show must still show more than this.
LEAST_SCALE = 0.01


def _equal_neighbours(items: str, part: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose ``part`` is the same as that of an item next to it."""
    return F.filter(items, lambda x, i: (part(x) == part(F.get(items, i + 1))) | (part(x) == part(F.get(items, i - 1))))


def with_counts(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the word, symbol, capital, line and repetition counts of every text (null: none)."""
    rows = docs.select(*keep, F.coalesce(docs[text], F.lit("")).alias("_text"))
    rows = rows.withColumns({"_words": F.regexp_extract_all("_text", F.lit(WORD), 0), "_lines": F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD))})
    following = lambda i: [F.get("_words", i + k) for k in range(1, WINDOW_WORDS)]
    rows = rows.withColumn("_hashes", F.transform("_words", lambda word, i: F.xxhash64(word, *following(i))))
    # Most texts have no two windows of equal hash. In the others only windows of equal hash are compared word by word:
    # equal ones stand next to each other once sorted, and their places tell which words they cover.
    # A number of 64 bits holds half a window's hash and its place, as plain numbers are sorted fastest.
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.shiftleft(h, 32).bitwiseOR(i.cast("long"))))
    rows = rows.withColumn("_placed", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed).otherwise(F.array().cast("array<bigint>")))
    whole = F.filter(F.transform(_equal_neighbours("_placed", lambda x: F.shiftright(x, 32)), lambda x: x.bitwiseAND(2**31 - 1).cast("int")), lambda i: i <= F.size("_words") - WINDOW_WORDS)
    window = lambda i: F.struct(F.concat_ws(" ", F.get("_words", i), *following(i)).alias("words"), i.alias("place"))
    rows = rows.withColumn("_windows", F.sort_array(F.transform(whole, window)))
    covered = F.flatten(F.transform(_equal_neighbours("_windows", lambda x: x.words), lambda x: F.array(*(x.place + k for k in range(WINDOW_WORDS)))))
    count = lambda column: column.cast("long")
    return rows.select(
        *keep, count(F.size("_words")).alias("n_words"), count(F.length(F.array_join("_words", ""))).alias("word_chars"),
        count(F.regexp_count("_text", F.lit(SYMBOLS))).alias("n_symbols"), count(F.regexp_count("_text", F.lit(r"\p{Lu}"))).alias("n_capitals"),
        count(F.size("_lines")).alias("n_lines"), count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        count(F.size(F.array_distinct(covered))).alias("n_repeat_words"))


def upper_binomial_risk(rejected: Column, good: Column, limit: float) -> Column:
    """Chance to see at most ``rejected`` of ``good`` documents rejected if the true share were ``limit``: an exact binomial tail.

    The terms are added from the largest down; those beyond a hundred standard deviations add nothing to a double.
    Only for fewer rejections than expected; more give 1.
    """
    def log_factorial(n: Column) -> Column:  # Stirling's series from ten up, exact to the last digits of a double
        z = n + 11.0
        series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
        return series - F.aggregate(F.sequence(F.lit(1), F.lit(10)), F.lit(0.0), lambda total, k: total + F.log(n + k))

    x, n = rejected.cast("double"), good.cast("double")
    largest = F.exp(log_factorial(n) - log_factorial(x) - log_factorial(n - x) + x * math.log(limit) + (n - x) * math.log1p(-limit))
    terms = F.least(rejected, F.ceil(100 * F.sqrt(n * limit) + 100)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    def add(state: Column, k: Column) -> Column:  # from the term of i = x - k + 1 rejections to that of i - 1
        i = x - k + 1
        term = state.term * i / (n - i + 1) * ((1 - limit) / limit)
        return F.struct(term.alias("term"), (state.total + term).alias("total"))
    tail = F.when(terms > 0, F.aggregate(F.sequence(F.lit(1), F.greatest(terms, F.lit(1))), start, add).total).otherwise(1.0)
    return F.when(x >= n * limit, 1.0).otherwise(F.least(F.lit(1.0), largest * tail))


def rate(signal: str) -> Column:
    """A signal's rate in a document, 0 where there is nothing to divide by."""
    return F.coalesce(F.try_divide(*(F.col(c) for c in SIGNALS[signal])), F.lit(0.0))


def excess() -> Column:
    """The largest rate of a document relative to its language's ``scales``."""
    return F.greatest(*(rate(signal) / F.col("scales")[signal] for signal in SIGNALS))


def certified_cutoffs(spark: SparkSession, counted: DataFrame, labels: DataFrame, limit: float, confidence: float) -> DataFrame:
    """``(lang, scales, factor)``: documents whose rate of any signal is over scale * factor are rejected in that language.

    ``counted`` has doc_id, lang and counts; ``labels`` has doc_id and quality. Of the certified steps, the one that
    tells the proposing half's documents apart best is used. Languages without a certified step are left out.
    """
    judged = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    judged = counted.join(judged, "doc_id").withColumn("proposes", F.xxhash64("doc_id") % 2 == 0)
    judged = materialize(judged, spark, "judged-documents")
    scales = materialize(judged.where("good and proposes").groupBy("lang").agg(F.struct(*(
        F.greatest(F.percentile_approx(rate(name), SCALE_SHARE, 10_000), F.lit(LEAST_SCALE)).alias(name) for name in SIGNALS)).alias("scales")), spark, "quality-scales")
    groups = {"held": "good and not proposes", "right": "good and proposes", "wrong": "not good and proposes"}
    factors = F.array(*map(F.lit, STEPS))
    tally = judged.join(scales, "lang").withColumn("excess", excess()).groupBy(
        "lang", "scales", F.size(F.filter(factors, lambda factor: factor >= F.col("excess"))).alias("passes")).agg(
        *(F.count_if(F.expr(group)).alias(name) for name, group in groups.items()))
    steps = materialize(
        tally.select("*", F.posexplode(factors).alias("at", "factor")).groupBy("lang", "scales", "at", "factor").agg(
            *(F.sum(name).alias(name) for name in groups),
            *(F.sum(F.when(F.col("passes") <= F.col("at"), F.col(name)).otherwise(0)).alias(f"{name}_over") for name in groups)),
        spark, "quality-steps")
    error = F.lit(1 - confidence) / steps.agg(F.countDistinct("lang")).scalar()
    order = Window.partitionBy("lang").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = F.min(upper_binomial_risk(F.col("held_over"), F.col("held"), limit) <= error).over(order)
    gain = F.coalesce(F.try_divide("wrong_over", "wrong"), F.lit(0.0)) - F.col("right_over") / F.col("right")
    return steps.withColumns({"passed": passed, "gain": gain}).where("passed").groupBy("lang", "scales").agg(
        F.max(F.struct("gain", "factor")).getField("factor").alias("factor"))


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, least_words: int = 50, repeated_percent: int = 50,
                    limit: float = 0.02, confidence: float = 0.95, text: str = "text", doc_id: str = "doc_id", group: str = "lang") -> DataFrame:
    """``doc_id``, the counts of :func:`with_counts`, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than ``least_words`` words, or over ``repeated_percent`` of 100 words stand in three-word
    windows that the text holds twice. Of the others, those are kept whose signals are within the cutoffs of their
    ``group``. With the given ``confidence`` for all groups at once, the cutoffs reject at most a share of ``limit``
    of a group's good documents (``quality`` above 0 in ``labels``; a document labelled twice is good if once called
    so). Groups with too few good labels to certify any cutoff keep all their documents. A null group is ``und``, a
    null text has no words; repeated rows and null ids each give a row. Other columns are ignored.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = with_counts(chosen, "text", keep=["doc_id", "lang"])
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    counted = materialize(counted.withColumn("base_failed", failed), spark, "quality-counts")
    cutoffs = materialize(certified_cutoffs(spark, counted.where("not base_failed"), labels, limit, confidence), spark, "quality-cutoffs")
    within = F.coalesce(excess() <= F.col("factor"), F.lit(True))
    return counted.join(cutoffs, "lang", "left").withColumn("kept", ~F.col("base_failed") & within).drop("scales", "factor")
