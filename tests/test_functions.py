"""Column functions: time rendering, stable ids, cent rounding, header parsing."""

import pytest
from cardwatch.sources.chunk_files import body_headers


def test_body_headers_and_record_counts(spark):
    # Made-up chunk bodies for the test: quoting, CRLF, a quoted line break, empty files.
    bodies = [
        ("a", "step,amount\n1,2\n3,4\n"),
        ("b", '"step","amount"\r\n"1","2"\r\n'),
        ("c", 'step,category\n1,"two\nlines"\n2,x'),
        ("d", ""),
        ("e", "step,amount\n"),
    ]
    df = spark.createDataFrame(bodies, "key string, body string")
    got = {r.key: (r.columns, r.records) for r in body_headers(df).collect()}
    assert got == {
        "a": (["step", "amount"], 2),
        "b": (["step", "amount"], 1),
        "c": (["step", "category"], 2),
        "d": (None, 0),
        "e": (["step", "amount"], 0),
    }
