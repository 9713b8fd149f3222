"""A small worked case of the three rules, and boundary cases of their thresholds."""

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import ranking, rules, stats
from cardwatch.operators.chunking import assign_chunks, usable_rows
from cardwatch.settings import RuleSettings

FEED = "seq long, customer string, gender string, merchant string, amount double"
IMPORTANCE = "Source string, Target string, Weight double, typeTrans string, fraud long"

GOLDEN_FEED = [
    (0, "A", "M", "m1", 10.0), (1, "A", "M", "m1", 20.0), (2, "B", "F", "m1", 30.0),
    (3, "B", "F", "m1", 30.0), (4, "C", "M", "m1", 5.0), (5, "D", "F", "m2", 50.0),
    (6, "B", "F", "m1", 10.0), (7, "B", "F", "m1", None), (8, "A", "M", "m1", 100.0),
    (9, "D", "F", "m2", 10.0), (10, "D", "M", "m2", 20.0), (11, "E", "M", "m2", 40.0),
    (12, "E", "M", "m2", 29.99), (13, "E", "M", "m2", 30.0),
]
GOLDEN_IMPORTANCE = [
    ("A", "m1", 0.5, "POS", 0), ("A", "m2", 0.2, "POS", 0), ("B", "m9", 0.1, "POS", 0),
    ("B", "m1", 0.9, "POS", 0), ("D", "m2", 0.4, "POS", 0),
]
GOLDEN = RuleSettings(chunk_size=6, merchant_gate=4, top_fraction=0.01, bottom_fraction=0.01,
                      pair_min_count=2, pair_max_avg=30.0, female_floor=0)


def detect(spark, feed, importance, settings, starting=None):
    rows = usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), settings.chunk_size))
    imp = spark.createDataFrame(importance, IMPORTANCE)
    out = rules.all_detections(rows, imp, settings, starting)
    return sorted((r.chunk_id, r.pattern_id, r.customer_name, r.merchant_id, r.occurrence)
                  for r in out.collect())


def test_golden_case(spark):
    got = detect(spark, GOLDEN_FEED, GOLDEN_IMPORTANCE, GOLDEN)
    assert got == sorted([
        (0, "PatId1", "A", "m1", 1), (0, "PatId2", "A", "m1", 1), (0, "PatId3", "", "m1", 1),
        (1, "PatId1", "B", "m1", 1), (1, "PatId2", "B", "m1", 1), (1, "PatId2", "D", "m2", 1),
        (1, "PatId3", "", "m2", 1), (2, "PatId2", "E", "m2", 1),
    ])


def test_starting_totals_move_the_gate(spark):
    start = spark.createDataFrame([("m2", 10)], "merchant_id string, total_transactions long")
    got = detect(spark, GOLDEN_FEED, GOLDEN_IMPORTANCE, GOLDEN, start)
    # m2 is now past the gate in chunk 0; D's only weight 0.4 is the lowest of its pool.
    assert (0, "PatId1", "D", "m2", 1) in got


def rows_of(spark, n, customer="c", merchant="m", amount=1.0, gender="M", start=0):
    return [(start + i, f"{customer}", gender, merchant, amount) for i in range(n)]


def test_gate_is_strict(spark):
    s = RuleSettings()
    feed = spark.createDataFrame(rows_of(spark, 10_001), FEED)
    rows = usable_rows(assign_chunks(feed, 10_000))
    eligible = stats.eligible_merchants(rows, s.merchant_gate).collect()
    assert [(r.chunk_id, r.total_transactions) for r in eligible] == [(1, 10_001)]


@pytest.mark.parametrize("n,expected", [(1, 1), (99, 1), (199, 1), (200, 2), (1000, 10)])
def test_fraction_cutoff(spark, n, expected):
    from cardwatch.functions.cutoffs import fraction_cutoff

    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(fraction_cutoff(F.col("n"), 0.01)).first()[0] == expected


def test_pair_rule_boundaries(spark):
    s = RuleSettings()
    feed = (rows_of(spark, 49, "a", amount=29.99) + rows_of(spark, 50, "b", amount=29.99, start=100)
            + rows_of(spark, 50, "c", amount=30.0, start=200))
    hits = rules.pattern_child(usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), 20_000)), s)
    assert [r.customer_name for r in hits.collect()] == ["b"]


def test_pair_rule_does_not_combine_chunks(spark):
    feed = rows_of(spark, 50, "a", amount=1.0)
    hits = rules.pattern_child(usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), 25)),
                               RuleSettings())
    assert hits.count() == 0


def test_pair_rule_null_customer_and_nan(spark):
    feed = [(i, None, "M", "m", float("nan") if i == 0 else 10.0) for i in range(50)]
    hits = rules.pattern_child(usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), 100)),
                               RuleSettings())
    got = hits.collect()
    assert len(got) == 1 and got[0].customer_name is None


@pytest.mark.parametrize("female,male,hit", [(100, 200, False), (101, 101, False), (101, 102, True)])
def test_gender_gap_boundaries(spark, female, male, hit):
    feed = [(i, f"f{i}", "F", "m", 1.0) for i in range(female)]
    feed += [(1000 + i, f"m{i}", "M", "m", 1.0) for i in range(male)]
    # Odd spellings count for neither gender.
    feed += [(5000, "x1", "'F'", "m", 1.0), (5001, "x2", "f", "m", 1.0), (5002, "x3", " F", "m", 1.0)]
    rows = usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), 20_000))
    assert (rules.pattern_gender_gap(rows, RuleSettings()).count() == 1) == hit


def test_gender_counts_customer_with_both_genders(spark):
    feed = [(0, "a", "M", "m", 1.0), (1, "a", "F", "m", 1.0), (2, None, "F", "m", 1.0),
            (3, "", "F", "m", 1.0)]
    rows = usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), 10))
    r = stats.gender_counts(rows).first()
    assert (r.male_count, r.female_count) == (1, 2)


def test_bottom_weights_pool_and_nulls(spark):
    # One top customer with 200 importance rows: two kept, the null weight first.
    s = RuleSettings(merchant_gate=0)
    feed = [(0, "a", "M", "m", 1.0)]
    importance = [("a", "x", None, "POS", 0)] + [("a", "x", 0.5, "POS", 0)] * 199
    got = detect(spark, feed, importance, s)
    assert [g for g in got if g[1] == "PatId1"] == [(0, "PatId1", "a", "m", 1), (0, "PatId1", "a", "m", 2)]


def test_unnamed_lowest_row_is_dropped_not_replaced(spark):
    s = RuleSettings(merchant_gate=0)
    feed = [(0, "", "M", "m", 1.0)]
    importance = [("", "m", 0.1, "POS", 0), ("x", "m", 0.05, "POS", 0)]
    got = detect(spark, feed, importance, s)
    assert [g for g in got if g[1] == "PatId1"] == []


def test_top_customer_weight_from_another_merchant(spark):
    s = RuleSettings(merchant_gate=0)
    got = detect(spark, [(0, "a", "M", "m", 1.0)], [("a", "other", 0.3, "POS", 0)], s)
    assert (0, "PatId1", "a", "m", 1) in got


@pytest.mark.parametrize("any_size", [False, True])
def test_bottom_fraction_weights_matches_brute_force(spark, any_size):
    import random

    rnd = random.Random(7)
    s = RuleSettings(chunk_size=50, merchant_gate=30, top_fraction=0.2, bottom_fraction=0.1)
    feed = [(i, f"c{rnd.randint(0, 12)}", "M", f"m{rnd.randint(0, 2)}", 1.0) for i in range(400)]
    importance = [(f"c{rnd.randint(0, 14)}", "t", rnd.choice([None, 0.1, 0.2, 0.3, 0.3]), "POS", 0)
                  for _ in range(300)]
    rows = usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), s.chunk_size))
    imp = spark.createDataFrame(importance, IMPORTANCE)
    eligible = stats.eligible_merchants(rows, s.merchant_gate)
    top = ranking.top_fraction_customers(stats.customer_counts(rows), eligible, s.top_fraction)
    got = sorted(tuple(r) for r in ranking.bottom_fraction_weights(top, imp, s.bottom_fraction, any_size)
                 .select("chunk_id", "merchant_id", "weight_rank", "Source", "Weight").collect())

    # Plain loops over the same rows.
    expected = []
    for (c, m) in sorted((r.chunk_id, r.merchant_id) for r in eligible.collect()):
        tops = [r.customer for r in top.collect() if (r.chunk_id, r.merchant_id) == (c, m)]
        pool = [(w if w is not None else float("-inf"), src, w) for src, _, w, _, _ in importance if src in tops]
        pool.sort(key=lambda x: (x[0], x[1]))
        k = max(1, int(len(pool) * s.bottom_fraction))
        expected += [(c, m, i + 1, src, w) for i, (_, src, w) in enumerate(pool[:k])]
    assert got == sorted(expected)


def test_pools_take_only_weights_that_can_be_kept(spark):
    # 150 rows of 150 weights, of which the lowest one is kept, in each of 20 pools.
    top = spark.range(20).selectExpr("id AS chunk_id", "'m' AS merchant_id", "'a' AS customer")
    importance = spark.createDataFrame([("a", "t", i / 100, "POS", 0) for i in range(150)], IMPORTANCE)
    rows = ranking.lowest_weights(top, importance, 0.01).collect()
    assert sorted((r.chunk_id, r.Weight, r["_k"]) for r in rows) == [(c, 0.0, 1) for c in range(20)]


@pytest.mark.parametrize("any_size", [False, True])
def test_top_fraction_customers_matches_brute_force(spark, any_size):
    import random

    rnd = random.Random(11)
    s = RuleSettings(chunk_size=300, merchant_gate=0, top_fraction=0.15)
    names = [None, "", " a", "A", "a", "b", "c", "d", "e", "f", "g"]
    feed = [(i, rnd.choice(names), "M", f"m{rnd.randint(0, 1)}", 1.0) for i in range(900)]
    rows = usable_rows(assign_chunks(spark.createDataFrame(feed, FEED), s.chunk_size))
    eligible = stats.eligible_merchants(rows, s.merchant_gate)
    def order(r):
        return tuple((x is None, x) for x in r)

    got = sorted((tuple(r) for r in ranking.top_fraction_customers(
        stats.customer_counts(rows), eligible, s.top_fraction, any_size).collect()), key=order)

    # Plain loops: count per chunk, merchant and customer, then sort and cut.
    from collections import Counter

    counts = Counter((i // s.chunk_size, m, c) for i, c, _, m, _ in feed)
    expected = []
    for chunk, merchant in sorted({(k[0], k[1]) for k in counts}):
        group = [(c, n) for (ch, m, c), n in counts.items() if (ch, m) == (chunk, merchant)]
        group.sort(key=lambda x: (-x[1], x[0] is None, x[0] or ""))
        k = max(1, int(len(group) * s.top_fraction))
        expected += [(chunk, merchant, c, n, i + 1) for i, (c, n) in enumerate(group[:k])]
    assert got == sorted(expected, key=order)
