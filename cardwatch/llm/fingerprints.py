"""Document fingerprints from terms of middling rarity (I-Match).

Only terms within a band of inverse document frequency count: they say what a text is about
and survive small edits. The lexicon of these terms is divided at random into subsets, some
holding many terms and some few, and each subset's terms in a text, distinct and sorted,
give one hash. An edit changes the hashes of the subsets it touches and no others.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.terms import distinct_terms, document_frequencies

LEAST_SHARE = 0.005
MOST_SHARE = 0.1
PARTS = 8
THINNING = 16
NO_TERMS = "...."
BLOCK_ROWS = 4096
MOST_BLOCKS = 100_000


def band_lexicon(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Terms in 0.5% to 10% of all documents.

    There are at most (mean number of distinct terms of a document) / 0.005 of them, however
    many documents there are.
    """
    total = docs.count()
    return [r.term for r in document_frequencies(docs, text_col).where(
        F.col("docs").between(LEAST_SHARE * total, MOST_SHARE * total)).select("term").collect()]


def fingerprint_parts(text: Column, lexicon: list[int]) -> Column:
    """Hashes of the 128 lexicon subsets for a text: 64 that share out all its terms and 64
    that share out a sixteenth of them. A text without any term of the lexicon uses all its
    terms; a null or blank text has none, which each subset shows as dots."""
    table = _lookup_table(lexicon)

    def used(terms: Column) -> Column:
        known = F.filter(terms, lambda t: F.array_contains(
            F.get(table, F.pmod(t, F.lit(max(1, len(lexicon)))).cast("int")), t))
        return _with(known, lambda k: F.sort_array(F.when(F.size(k) > 0, k).otherwise(terms)))

    def thinned(terms: Column) -> Column:
        return F.filter(terms, lambda t: F.pmod(t, F.lit(THINNING)) == 0)

    return _with(distinct_terms(text), lambda terms: _with(used(terms), lambda t: F.concat(
        _subset_hashes(t, 8), _with(thinned(t), lambda few: _subset_hashes(few, 16)))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lookup_table(lexicon: list[int]) -> Column:
    """The lexicon as one constant array of small buckets, the bucket being the remainder."""
    buckets = [[] for _ in range(max(1, len(lexicon)))]
    for term in lexicon:
        buckets[term % len(buckets)].append(term)
    return F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), "array<array<bigint>>")


def _subset_hashes(terms: Column, bit: int) -> Column:
    """Deal terms into 8 x 8 subsets by six bits of their hash and hash each subset."""
    def part(values: Column, number: Column, first: int) -> Column:
        return F.filter(values, lambda t: F.shiftrightunsigned(t, first).bitwiseAND(F.lit(PARTS - 1)) == number)

    numbers = F.sequence(F.lit(0), F.lit(PARTS - 1))
    groups = F.transform(numbers, lambda k: part(terms, k, bit))
    subsets = F.flatten(F.transform(groups, lambda g: F.transform(numbers, lambda k: part(g, k, bit + 3))))
    return F.transform(subsets, _hash)


def _hash(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.right(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), F.lit(4))) \
        .otherwise(NO_TERMS)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that hold a term in either text; 1 for two
    texts without terms."""
    both = F.zip_with(one, other, lambda a, b: F.when((a == NO_TERMS) & (b == NO_TERMS), 0)
                      .when(a == b, 1).otherwise(2))
    equal, used = F.size(F.filter(both, lambda x: x == 1)), F.size(F.filter(both, lambda x: x > 0))
    return F.when(used == 0, 1.0).otherwise(equal / used)


def with_successor_blocks(docs: DataFrame, id_col: str) -> DataFrame:
    """Put documents into blocks of consecutive ids, each followed by its successor.

    Adds ``block`` and ``borrowed``. In a block sorted by ``borrowed``, then descending id,
    every document stands before the next one in descending order of all ids; the borrowed
    row at the end is a copy of the next block's first. The last document is followed by the
    first of all.
    """
    low, high, total = docs.agg(F.min(id_col), F.max(id_col), F.count("*")).first()
    blocks = min(max(1, (total or 0) // BLOCK_ROWS), MOST_BLOCKS)
    width = ((high or 0) - (low or 0)) // blocks + 1
    block = F.coalesce(F.floor((F.col(id_col) - F.lit(low or 0)) / width), F.lit(-1))
    order = Window.orderBy("block")
    firsts = docs.groupBy(block.alias("block")).agg(F.max(id_col).alias("first"))
    firsts = firsts.select("first", F.coalesce(
        F.lead("block").over(order), F.min("block").over(order)).alias("borrower"))
    return docs.join(F.broadcast(firsts), F.col(id_col) == F.col("first"), "left").select(
        *docs.columns, F.inline(F.filter(F.array(
            F.struct(block.alias("block"), F.lit(False).alias("borrowed")),
            F.struct(F.col("borrower").alias("block"), F.lit(True).alias("borrowed")),
        ), lambda x: x["block"].isNotNull())))


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell an edited text from another one.

    The edited text has its second half replaced by the beginning of the next document in
    descending id order.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = band_lexicon(docs)
    order = Window.partitionBy("block").orderBy("borrowed", F.desc("doc_id"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next", F.lit(1), half))
    rows = with_successor_blocks(docs, "doc_id").withColumn("next", F.lead("text").over(order)).select(
        "doc_id", "block", "borrowed", size.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"), fingerprint_parts(F.col("text"), lexicon).alias("own"),
        fingerprint_parts(edited, lexicon).alias("edited"))
    return rows.withColumn("next", F.lead("own").over(order)).where("not borrowed").select(
        "doc_id", "n_chars", "edited_sha256", F.array_join("own", "").alias("fingerprint"),
        F.array_join("edited", "").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
