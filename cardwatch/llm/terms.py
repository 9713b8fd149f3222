"""Terms of whole texts and the number of documents that hold each, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text: runs of letters and digits, case folded."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(F.array_distinct(words), ""), lambda w: F.xxhash64(w))


def document_frequencies(docs: DataFrame, text_col: str = "text", among: DataFrame | None = None) -> DataFrame:
    """(term, docs): in how many rows each term occurs, over all rows and whole texts; with
    ``among``, a table with a column ``term``, only for those terms."""
    terms = docs.select(F.explode(distinct_terms(F.col(text_col))).alias("term"))
    if among is not None:
        terms = terms.join(among, "term", "left_semi")
    return terms.groupBy("term").agg(F.count("*").alias("docs"))
