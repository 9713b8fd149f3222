"""Remove personal data from whole texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A word that keeps
appearing beside one such value discloses it even when the value is gone: the pointwise
mutual information of word and value, as a share of the value's own information, says how
far. Words above one threshold are generalised, above a higher one removed, wherever they
stand in any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.terms import document_frequencies
from cardwatch.session import new_work_dir

PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": r"\.[0-9]+\.", "card": "[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
WORD = r"(?<![\p{L}\p{N}])\p{L}{2,}+(?![\p{L}\p{N}])"
CONTEXT_CHARS = 40
LEAST_TEXTS = 3
GENERALISE = 0.8
REMOVE = 0.95
BROADCAST_PAIRS = 100_000
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _matches(text: Column, pattern: str | Column, rank: int, kind: str) -> Column:
    """Spans of the matches of a pattern, from the lengths of the texts between them."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.split(text, pattern).alias("gaps"))

    def span(x: Column, value: Column, k: Column) -> Column:
        start = F.length(F.array_join(F.slice(x["gaps"], F.lit(1), k + 1), "")) \
            + F.length(F.array_join(F.slice(x["found"], F.lit(1), k), ""))
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).alias("end"),
                        F.lit(kind).alias("kind"), value.alias("value"))

    return F.flatten(F.transform(F.array(parts), lambda x: F.transform(x["found"], lambda v, k: span(x, v, k))))


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    doubled = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda d, k: F.when(
        k % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0
    part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.when(kind == "ip", value.rlike(rf"^{part}(\.{part}){{3}}$")).when(kind == "card", luhn) \
        .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True)


def personal_spans(text: Column) -> Column:
    """All personal data of a text: start, end (code points, end exclusive), kind and value,
    by start and then in the order e-mail, ip, card, phone. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    found = [F.when(text.rlike(NEEDED[kind]), _matches(text, pattern, rank, kind))
             .otherwise(F.array().cast(SPAN)) for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.sort_array(F.filter(F.concat(*found), lambda x: _is_valid(x["kind"], x["value"])))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _context(text: Column, hit: Column) -> Column:
    """What stands around a personal value, without the words that the outer ends cut off."""
    first = F.greatest(hit["start"] - CONTEXT_CHARS - 1, F.lit(0))
    left = F.substring(text, first + 1, hit["start"] - first)
    right = F.substring(text, hit["end"] + 1, F.lit(CONTEXT_CHARS + 1))
    return F.concat(
        F.when(first > 0, F.regexp_replace(left, r"^[\p{L}\p{N}]+", "")).otherwise(left), F.lit(" "),
        F.when(F.length(right) > CONTEXT_CHARS, F.regexp_replace(right, r"[\p{L}\p{N}]+\z", "")).otherwise(right))


def _disclosure(total: Column) -> Column:
    """How much of a value's own information a word beside it gives away."""
    return F.log(total * F.col("together") / (F.col("docs") * F.col("with_value"))) \
        / F.greatest(F.log(total / F.col("with_value")), F.lit(0.1))


def _disclosing_terms(found: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Hashes of the words that disclose a personal value (``term``), and whether to remove them.

    ``found`` has the text and its personal spans. All counts are of distinct whole texts, so
    copies of a text weigh nothing, while different texts with one signature line all count.
    The contexts are few and stored in the shared folder.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "privacy")
    found.where(F.size("personal") > 0).select("text", F.explode("personal").alias("hit")).select(
        F.xxhash64("text").alias("holder"), F.lower(F.regexp_replace("hit.value", "[ ()-]", "")).alias("value"),
        _context(F.col("text"), F.col("hit")).alias("context")).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    values = contexts.groupBy("value").agg(F.count_distinct("holder").alias("with_value"))
    total = F.lit(float(max(2, docs.select(F.xxhash64(text_col)).distinct().count())))
    words = contexts.select("value", "holder", F.explode(_words(F.col("context"))).alias("word")) \
        .select("value", "holder", F.xxhash64(F.lower("word")).alias("term"))
    # A word stands in at least as many texts as contexts hold it; common words end here.
    words.groupBy("value", "term").agg(F.count_distinct("holder").alias("together")) \
        .where(F.col("together") >= LEAST_TEXTS).join(values, "value") \
        .join(words.groupBy("term").agg(F.count_distinct("holder").alias("docs")), "term") \
        .where(_disclosure(total) >= GENERALISE).drop("docs").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    among = _broadcast_few(pairs.select("term").distinct(), pairs)
    pairs.join(document_frequencies(docs.select(text_col).distinct(), text_col, among), "term") \
        .groupBy("term").agg(F.max(_disclosure(total)).alias("disclosure")).where(F.col("disclosure") >= GENERALISE) \
        .select("term", (F.col("disclosure") >= REMOVE).alias("remove")).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    return _broadcast_few(terms, terms)


def _broadcast_few(table: DataFrame, counted: DataFrame) -> DataFrame:
    return F.broadcast(table) if counted.count() <= BROADCAST_PAIRS else table


def _spans_of_words(text: Column, words: Column, kind: str) -> Column:
    """Spans of all places where one of the words stands in the text."""
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(words) > 0, _matches(text, pattern, 4, kind)).otherwise(F.array().cast(SPAN))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind in brackets, and treat words that disclose it.

    Returns the columns of ``docs`` with the text changed, and ``personal`` (the pattern
    spans) and ``terms`` (the spans of disclosing words, of kind ``term`` if generalised to
    ``[WORD]`` and ``removed`` if deleted), which replace columns of those names. Words
    inside a personal value are no spans of their own. Spans refer to the input text. A null text stays null. Equal rows are treated alike.
    """
    kept = [c for c in docs.columns if c not in ("personal", "terms")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("key")).withColumn("personal", personal_spans(F.col("text")))
    disclosing = _disclosing_terms(rows.select("text", "personal"), docs, text_col)
    held = rows.select("key", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")) \
        .withColumn("term", F.xxhash64(F.lower("word"))).join(disclosing, "term").groupBy("key").agg(
            F.collect_set(F.when(~F.col("remove"), F.col("word"))).alias("general"),
            F.collect_set(F.when(F.col("remove"), F.col("word"))).alias("removed"))
    terms = F.concat(*[_spans_of_words(F.col("text"), F.col(words), kind)
                       for words, kind in (("general", "term"), ("removed", "removed"))])
    marked = rows.join(held, "key", "left").withColumn("terms", F.filter(F.sort_array(terms), lambda x: ~F.exists(
        "personal", lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"]))))
    clean = _replace(F.col("text"), F.sort_array(F.concat("personal", "terms")))
    return marked.select(*[clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept],
                         "personal", "terms")


def _replace(text: Column, spans: Column) -> Column:
    label = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[WORD]", "removed": ""}
    labels = F.create_map(*[F.lit(x) for pair in label.items() for x in pair])

    def step(done: Column, x: Column) -> Column:
        between = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        return F.when(x["start"] >= done["at"], F.struct(
            x["end"].alias("at"), F.concat(done["out"], between, labels[x["kind"]]).alias("out"))) \
            .otherwise(F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["out"].alias("out")))

    changed = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                          lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data found in every document, and the words that disclose it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counts = [_count("personal", kind).alias(f"n_{kind}") for kind in PATTERNS]
    return sanitise(docs).select(
        "doc_id", *counts, F.sha2(span_list(F.col("personal")), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat("personal", "terms"))).alias("spans"))
