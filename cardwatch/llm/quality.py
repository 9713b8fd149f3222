"""Quality of whole texts by weak supervision: rules vote, their accuracies are estimated.

Every rule looks at one measure of a text and votes good, bad or abstains. No labels are
needed: expectation-maximisation over all documents finds how far each rule can be trusted and
how common good texts are, and the posterior probability decides. Only the distinct vote
patterns, at most three to the number of rules, take part in the iterations.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_work_dir

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
PASSES = 12


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word and repetition measures of each whole text to ``docs``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in three-word windows that occur twice or more), ``n_plain_words`` (words of
    letters, with one closing mark at most) and ``n_distinct_words``. They replace columns
    of those names. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blank = r"[\x20\x09-\x0D]+"
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    words = docs.withColumns({
        "_words": F.array_remove(F.split(text, blank), ""), "_lines": lines,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    })
    third = F.slice("_words", 3, F.greatest(F.size("_words"), F.lit(1)))
    windows = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "n_plain_words": (F.size("_words") - F.size(F.filter(
            "_words", lambda w: ~w.rlike(r"^\p{L}+[.,;:!?]?$")))).cast("long"),
        "_windows": F.sort_array(F.transform(third, lambda w, k: F.struct(
            F.xxhash64(F.get("_words", k), F.get("_words", k + 1), w).alias("words"), k.alias("at")))),
    })

    def same(window: Column, k: Column) -> Column:
        return F.coalesce(window["words"] == F.get("_windows", k)["words"], F.lit(False))

    repeated = F.filter("_windows", lambda x, k: same(x, k - 1) | same(x, k + 1))
    found = windows.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("_repeated", lambda at, k: F.least(
            F.coalesce(F.get("_repeated", k + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n)
    return found.withColumn("n_repeat_words", covered.cast("long")) \
        .drop("_words", "_lines", "_windows", "_repeated")


def quality_votes() -> dict[str, Column]:
    """The rules: 1 votes good, -1 bad, 0 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    plain, distinct = F.col("n_plain_words") / words, F.col("n_distinct_words") / words
    return {
        "length": vote(F.col("n_words").between(80, 100_000), F.col("n_words") < MIN_WORDS),
        "word_length": vote(length.between(3, 10), (length < 2.5) | (length > 14)),
        "symbols": vote(symbols < 0.02, symbols > 0.1),
        "repeated_words": vote(repeats < 0.15, repeats > 0.4),
        "repeated_lines": vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") * 20 > words),
        "plain_words": vote(plain > 0.8, plain < 0.7),
        "distinct_words": vote(distinct > 0.3, distinct < 0.1),
    }


def score_quality(measured: DataFrame) -> DataFrame:
    """Add ``quality``, the probability that a text is good, to measured texts.

    Each rule has two rates: how often it votes bad on bad texts and on good ones. An
    abstention says nothing. The votes are stored once in the shared folder. An empty table
    gives no rows.
    """
    spark = measured.sparkSession
    rules = quality_votes()
    folder = new_work_dir(spark, "quality")
    measured.withColumns({f"_{k}": v for k, v in rules.items()}).write.parquet(folder)
    voted = spark.read.parquet(folder)
    votes = [F.col(f"_{k}") for k in rules]
    counts = f"{folder}-patterns"
    voted.groupBy(*votes).agg(F.count("*").alias("_texts")).coalesce(1).write.parquet(counts)
    patterns = spark.read.parquet(counts)
    common, caught, alarms = 0.9, [0.6] * len(votes), [0.05] * len(votes)
    good = F.col("_good")
    bad = F.col("_texts") - good
    for _ in range(PASSES):
        weighed = patterns.withColumn("_good", _posterior(votes, common, caught, alarms) * F.col("_texts"))
        row = weighed.agg(
            F.sum(good), F.sum("_texts"),
            *[F.sum(F.when(cast, share).otherwise(0.0)) for v in votes for cast, share in (
                (v == -1, bad), (v != 0, bad), (v == -1, good), (v != 0, good))]).first()
        if not row[1]:
            break
        common = _between((row[0] + 9) / (row[1] + 10), 0.5, 0.99)
        rates = [row[k:k + 4] for k in range(2, len(row), 4)]
        caught = [_between((hit + 3) / (cast + 5), 0.3, 0.95) for hit, cast, _, _ in rates]
        alarms = [_between((hit + 0.05) / (cast + 1), 0.002, 0.1) for _, _, hit, cast in rates]
    return voted.withColumn("quality", _posterior(votes, common, caught, alarms)) \
        .drop(*[f"_{k}" for k in rules])


def _between(rate: float, least: float, most: float) -> float:
    """Keep a bad vote evidence against a text, so good and bad never trade places."""
    return min(max(rate, least), most)


def _posterior(votes: list[Column], common: float, caught: list[float], alarms: list[float]) -> Column:
    """Probability that a text is good, from the odds that each vote gives against it."""
    against = [F.when(v == -1, hit / alarm).when(v == 1, (1 - hit) / (1 - alarm)).otherwise(1.0)
               for v, hit, alarm in zip(votes, caught, alarms)]
    return 1 / (1 + reduce(mul, against, F.lit((1 - common) / common)))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept: long enough, not mostly repeated
    and more likely good than bad."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(measure_texts(docs).drop("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
