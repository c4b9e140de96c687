"""Per-batch validation against a brute-force Python version, on odd rows built here."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.operators.cleaning import clean_by_key, clean_results, rejected_results

KEYED = "file_date string, k1 bigint, k2 bigint, v string, n int"


def brute_clean(rows):
    valid = [r for r in rows if r[1] is not None and r[2] is not None]
    versions = defaultdict(set)
    for r in valid:
        versions[(r[0], r[1], r[2])].add(r)
    kept = sorted({next(iter(v)) for v in versions.values() if len(v) == 1}, key=repr)
    counts = Counter()
    for r in rows:
        if r[1] is None or r[2] is None:
            counts[(r[0], "null_key")] += 1
        elif len(versions[(r[0], r[1], r[2])]) > 1:
            counts[(r[0], "conflicting_key")] += 1
    return kept, dict(counts)


row = st.tuples(
    st.sampled_from(["2021-01-01", "2021-01-08"]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "\\N", ""])),
    st.one_of(st.none(), st.integers(0, 1)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=25))
def test_clean_by_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, KEYED)
    cleaned = clean_by_key(df, ["k1", "k2"])
    kept = sorted((tuple(r) for r in cleaned.kept.collect()), key=repr)
    counts = dict(Counter((r["file_date"], r["reason"]) for r in cleaned.rejected_rows(df).collect()))
    want_kept, want_counts = brute_clean(rows)
    assert kept == want_kept
    assert counts == want_counts


def test_rows_that_differ_only_in_which_value_is_null_conflict(spark):
    rows = [("d1", 1, "a", None), ("d1", 1, None, "a"), ("d1", 2, None, "a"), ("d1", 2, None, "a")]
    df = spark.createDataFrame(rows, "file_date string, k bigint, v string, w string")
    cleaned = clean_by_key(df, ["k"])
    assert [r["k"] for r in cleaned.conflicts.collect()] == [1] and [r["k"] for r in cleaned.kept.collect()] == [2]
    assert cleaned.rejected_rows(df).count() == 2


RESULT_ROWS = [
    # file_date, resultId, raceId, driverId, v   (made-up result rows)
    ("d1", 1, 10, 100, "a"),
    ("d1", 1, 10, 100, "a"),  # exact repeat, kept once
    ("d1", 2, 10, 100, "b"),  # later id for the same race and driver: dropped
    ("d1", 3, 10, 101, "c"),
    ("d1", 3, 10, 101, "x"),  # same id, differing values: both set aside
    ("d1", 4, 11, 102, "d"),
    ("d1", 4, 11, 103, "d"),  # one id for two drivers: both set aside
    ("d1", None, 11, 104, "e"),  # NULL id
    ("d2", 2, 10, 100, "b"),  # another batch: its own lowest id
]


def test_clean_results_rules(spark):
    df = spark.createDataFrame(RESULT_ROWS, "file_date string, resultId bigint, raceId bigint, driverId bigint, v string")
    cleaned = clean_results(df)
    kept = sorted(tuple(r) for r in cleaned.kept.collect())
    assert kept == [("d1", 1, 10, 100, "a"), ("d2", 2, 10, 100, "b")]
    counts = Counter((r["file_date"], r["reason"]) for r in rejected_results(df, cleaned).collect())
    assert counts == {("d1", "conflicting_key"): 4, ("d1", "null_key"): 1}
