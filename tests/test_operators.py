"""Test the generic operators against naive reference implementations."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from siloweave.functions.text import fold_case_and_accents
from siloweave.operators import ranges, sequences
from siloweave.operators.idsets import (
    count_distinct_ids,
    pack_ids,
    unpack_ids,
    exclude_ids,
)
from siloweave.operators.joins import lookup_join
from siloweave.operators.ranges import IdRange, filter_by_id_ranges
from siloweave.operators.ranks import (
    bottom_n_ids,
    median,
    percentile,
    cumulative_histogram,
)
from siloweave.operators.running import (
    add_exclusive_running_max,
    add_sorted_row_numbers,
    add_exclusive_running_sum,
    with_index,
)
from siloweave.operators.stacking import (
    union_by_name,
    with_installation_id,
    deduplicate_column_names,
)
from tests.comparison import assert_same_rows, create_df, sort_rows

EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**31, 2**63 - 1]
ids = st.lists(st.integers(-200, 200) | st.integers(-(2**63), 2**63 - 1), max_size=60)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@few_examples
@given(ids, ids)
@example(EXTREME_IDS * 2, EXTREME_IDS[::2])
def test_packed_ids_behave_like_sets(spark, left_ids, right_ids):
    left_df, right_df = (
        create_df(spark, "g long, id long", [(1, i) for i in x])
        for x in (left_ids, right_ids)
    )
    assert_same_rows(
        count_distinct_ids(left_df, ["g"], "n"),
        [(1, len(set(left_ids)))] if left_ids else [],
    )
    assert_same_rows(
        unpack_ids(pack_ids(left_df, ["g"])).select("id"), [(i,) for i in set(left_ids)]
    )
    assert_same_rows(
        exclude_ids(left_df, right_df, ["g"]),
        [(1, i) for i in left_ids if i not in right_ids],
    )


@pytest.mark.parametrize("block_bits", [(), (2,), (1, 2, 3), (14, 18)])
def test_running_aggregates_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(1)
    keys = sorted({*EXTREME_IDS, *rng.sample(range(-99, 99), 60)})
    rows, expected = [], []
    for group in (1, 2):
        values = [rng.randint(-50, 50) for _ in keys]
        rows += [(group, *pair) for pair in zip(keys, values)]
        sums, maxima = accumulate(values, initial=0), [None, *accumulate(values, max)]
        expected += [(group, *fields) for fields in zip(keys, sums, maxima)]
    df = create_df(spark, "g long, id long, v long", rows)

    sum_df = add_exclusive_running_sum(
        df, ["g"], ["id"], col("v"), "s", block_bits
    ).select("g", "id", "s")
    max_df = add_exclusive_running_max(
        df, ["g"], ["id"], col("v"), "m", block_bits
    ).select("g", "id", "m")
    assert_same_rows(sum_df.join(max_df, ["g", "id"]), expected)


@pytest.mark.parametrize("block_bits", [(), (1, 2)])
def test_running_sum_respects_tiebreaker_columns(spark, block_bits):
    df = create_df(
        spark,
        "g long, id long, v long",
        [(1, 9, 30), (1, 9, 10), (1, 9, 20), (1, 0, 99)],
    )
    sum_df = add_exclusive_running_sum(
        df, ["g"], ["id"], col("v"), "s", block_bits, then_by=["v"]
    )
    assert sort_rows(sum_df.select("v", "s")) == [
        (10, 99),
        (20, 109),
        (30, 129),
        (99, 0),
    ]


@pytest.mark.parametrize("max_block_rows", [100, 1])
def test_with_index_preserves_duplicate_and_null_ids(spark, max_block_rows):
    rows = [(5, 2), (5, 2), (None, 2), (2**40, 1), (-1, 1)]
    indexed_df = with_index(
        create_df(spark, "id long, installation_id long", rows), "id", max_block_rows
    )
    assert sort_rows(indexed_df) == [
        (0, -1, 1),
        (1, 2**40, 1),
        (2, None, 2),
        (3, 5, 2),
        (4, 5, 2),
    ]


def test_row_numbers_support_ordering_by_string_column(spark):
    df = create_df(spark, "g long, t string", [(1, "b"), (1, None), (2, "z"), (1, "a")])
    numbered_df = add_sorted_row_numbers(df, ["g"], [desc("t")], "n")
    assert sort_rows(numbered_df) == [
        (1, None, 2),
        (1, "a", 1),
        (1, "b", 0),
        (2, "z", 0),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    keys = [1] * 300 + [None] * 200 + [7] * 100 + list(range(40))
    fact_df = create_df(
        spark, "k long, n long", [(key, n // 2) for n, key in enumerate(keys)]
    )
    dim_df = create_df(
        spark, "k long, v string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(
        lookup_join(fact_df, dim_df, ["k"], how), fact_df.join(dim_df, "k", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("payload", ["id", "'all rows of a key are copies'"])
def test_salted_join_distributes_hot_key(
    spark, as_if_huge, session_settings, hot_key, payload
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_df = spark.range(0, 6_000, numPartitions=40)
    fact_df = ids_df.selectExpr(f"{payload} AS v", f"IF(id < 3000, {hot_key}, id) AS k")
    joined_df = lookup_join(fact_df, spark.range(6_000).toDF("k"), ["k"], "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "*").collect()
    )
    assert max(partition_sizes.values()) < 1_500


def test_exact_percentiles(spark):
    groups = {
        1: [5],
        2: [1, 2**40],
        3: [0] * 90 + list(range(10, 20)),
        4: list(range(-3, 4)),
    }
    df = create_df(
        spark,
        "g long, v long",
        [(g, v) for g, values in groups.items() for v in values],
    )
    result_df = (
        cumulative_histogram(df, ["g"], "v")
        .groupBy("g")
        .agg(median("v"), percentile("v", 90))
    )
    medians = [float(statistics.median(values)) for values in groups.values()]
    assert sort_rows(result_df) == list(zip(groups, medians, [5, 2**40, 0, 3]))


def test_bottom_n_ids_ignores_duplicates(spark):
    df = create_df(
        spark, "g long, id long", [(1, 1), (1, 1), (1, 70), (1, 71), (1, 999), (2, 3)]
    )
    assert sort_rows(bottom_n_ids(df, ["g"], 2)) == [(1, 1), (1, 70), (2, 3)]


@pytest.mark.parametrize("max_literal_ranges", [4, 2, 1])
def test_filters_id_ranges_with_literals_or_join(
    spark, monkeypatch, max_literal_ranges
):
    monkeypatch.setattr(ranges, "MAX_LITERAL_RANGES", max_literal_ranges)
    rows = [
        (installation_id, row_id)
        for installation_id in range(1, 6)
        for row_id in (9, 10, 11)
    ]
    id_ranges = {1: IdRange(10), 2: IdRange(through=9), 3: IdRange(9, 10), 4: IdRange()}
    filtered_df = filter_by_id_ranges(
        create_df(spark, "installation_id long, id long", rows), id_ranges
    )
    assert sort_rows(filtered_df) == [
        (1, 11),
        (2, 9),
        (3, 10),
        (4, 9),
        (4, 10),
        (4, 11),
    ]


@pytest.mark.parametrize("is_crowded", [False, True])
def test_previous_row_is_found_across_time_buckets(
    spark, monkeypatch, capsys, is_crowded
):
    monkeypatch.setattr(sequences, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(sequences, "MAX_SLOT_ROWS", 10 if is_crowded else 1_000)
    rng = random.Random(2)
    offsets = [0] * 40 + [n / 7 for n in range(20)] + [600 * n for n in range(40)]
    start = datetime(2021, 3, 14, 1)
    rows = [
        (n % 2, start + timedelta(seconds=rng.choice(offsets)), 999 * n)
        for n in range(300)
    ]
    df = create_df(spark, "u long, t timestamp_ntz, id long", rows + rows[:50])

    pairs_df = sequences.with_previous_row(df, ["u"], "t", ["id"]).select(
        "previous_id", "id"
    )
    assert_same_rows(
        pairs_df, [(a[2], b[2]) for a, b in pairwise(sorted(rows)) if a[0] == b[0]]
    )
    pairs_df.explain()
    assert ("_slot1" in capsys.readouterr().out) == is_crowded


@pytest.mark.parametrize("pause", ["1 SECOND", "1 HOUR"])
@pytest.mark.parametrize("users", [500, 4_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, users, pause):
    monkeypatch.setattr(sequences, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 400)
    df = spark.range(4 * users).selectExpr(
        "id",
        "id DIV 4 AS u",
        f"TIMESTAMP_NTZ '2021-01-01' + id % 4 * INTERVAL {pause} AS t",
    )
    pairs_df = sequences.with_previous_row(df, ["u"], "t", ["id"])
    actual = pairs_df.select(
        "previous_id", "id", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n - 1, n) for n in range(4 * users) if n % 4
    ]
    assert max(Counter(row.task for row in actual).values()) < 600


def test_hot_key_is_counted_once_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 400)
    partition_sizes = Counter()
    original_spread = sequences._spread

    def spread_spy(df, by, num_partitions):
        repartitioned_df = original_spread(df, by, num_partitions)
        partition_sizes.update(repartitioned_df.select(spark_partition_id()).collect())
        return repartitioned_df

    monkeypatch.setattr(sequences, "_spread", spread_spy)
    input_df = spark.range(0, 8_000, 1, 40).selectExpr(
        "id % 2 AS g", "if(id % 2 = 0 OR id = 1, -1, id % 500) AS u"
    )
    counts_df = sequences.count_rows_and_keys(
        input_df, ["g"], ["u"], sample_from=input_df
    )
    assert sort_rows(counts_df) == [(0, 4_000, 1), (1, 4_000, 251)]
    assert max(partition_sizes.values()) < 1_000


def test_installation_id_replaces_existing_column_and_comes_last(spark):
    result_df = with_installation_id(
        create_df(spark, "INSTALLATION_ID string, id long", [("x", 1)]), 7
    )
    assert (result_df.columns, sort_rows(result_df)) == (
        ["id", "installation_id"],
        [(1, 7)],
    )


def test_union_by_name_handles_schema_drift_in_any_order(spark):
    midnight = datetime(2021, 1, 1)
    noon = datetime(2021, 1, 2, 12)
    dfs = [
        create_df(spark, "id int, code long, seen date", [(1, 3, date(2021, 1, 1))]),
        create_df(spark, "CODE string, id long, extra boolean", [("L4", 2**40, True)]),
        create_df(spark, "seen timestamp_ntz, id short", [(noon, 3)]).withColumn(
            "code", lit(None)
        ),
    ]
    expected = [
        (1, "3", midnight, None),
        (3, None, noon, None),
        (2**40, "L4", None, True),
    ]
    for ordered_dfs in (dfs, dfs[::-1]):
        assert (
            sort_rows(union_by_name(ordered_dfs).select("id", "code", "seen", "extra"))
            == expected
        )


def test_duplicate_column_names_get_numeric_suffixes(spark):
    df = spark.range(1).selectExpr("id", "id AS ID", "id AS id_2", "id")
    assert deduplicate_column_names(df).columns == ["id", "ID_3", "id_2", "id_4"]


def test_folding_normalizes_case_and_accents_but_preserves_spaces(spark):
    expected_by_input = {
        "Météo ": "meteo ",
        "ME\u0301TÉO": "meteo",
        "İ": "i",
        "Ø": "ø",
        "": "",
        None: None,
    }
    df = create_df(spark, "t string", [(text,) for text in expected_by_input])
    assert (
        dict(df.select("t", fold_case_and_accents("t")).collect()) == expected_by_input
    )
