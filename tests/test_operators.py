"""Tests for generic operators: correctness on every execution path and handling of key skew."""

import logging
import statistics
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, nullif, uuid, when

from linekeeper.operators import joins, running, sieve
from linekeeper.operators.graph import connected_components, nearest_sources
from linekeeper.operators.running import (
    exact_medians,
    join_as_of,
    with_preceding_aggregates,
)
from linekeeper.operators.typos import match_phones_one_edit_apart
from tests.support.compare import assert_same_rows, to_sorted_rows


@pytest.fixture(params=["spark", "strained"])
def either_route(request):
    return request.getfixturevalue(request.param)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = df.filter(col("id") < 50_000).groupBy("key").count()

    joined_df = joins.join_split(df.withColumn("text", uuid()), lookup_df, ["key"], how)
    aggregated_df = joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))

    assert "skew=true" in get_final_plan(aggregated_df, capsys)


def test_join_split_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        joins.join_split(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("words, most_strays", [(1, 2_000), (1_024, 20)])
def test_bitmap_prefilter_has_no_false_negatives_across_key_types(
    strained, words, most_strays
):
    keys_df = strained.range(0, 2_000, 10).select(col("id").cast("int"))

    filtered_rows = to_sorted_rows(
        joins.bitmap_prefilter(strained.range(2_000), keys_df, ["id"], words)
    )

    assert [row for row in filtered_rows if row[0] % 10 == 0] == to_sorted_rows(keys_df)
    assert len(filtered_rows) <= 200 + most_strays


@pytest.mark.parametrize("most_blocks, most_strays", [(1, 1_800), (1_000, 100)])
def test_bloom_filter_preserves_all_matches_and_rows(
    strained, monkeypatch, most_blocks, most_strays
):
    monkeypatch.setattr(sieve, "MOST_BLOCKS", most_blocks)
    df = strained.range(2_000).withColumn("key", nullif(col("id") % 1_000, lit(0)))
    bloom_filter = sieve.BloomFilter(df.filter("id % 10 = 0"), ["key"])

    flagged_df = bloom_filter.apply(
        df, lambda candidates_df: candidates_df.withColumn("kept", lit(True))
    )

    assert to_sorted_rows(flagged_df.drop("kept")) == to_sorted_rows(df)
    assert flagged_df.filter("kept and id % 10 = 0").count() == 200
    assert flagged_df.filter("kept").count() <= 200 + most_strays
    with pytest.raises(TypeError, match="different types"):
        bloom_filter.keep(df.withColumn("key", col("key").cast("int")))


@pytest.mark.parametrize("longest_inlined", [0, 1_000])
def test_is_in_code_list_with_and_without_inlining(spark, monkeypatch, longest_inlined):
    monkeypatch.setattr(joins, "LONGEST_INLINED_LIST", longest_inlined)
    codes_df = spark.createDataFrame([(1,), (3,), (None,)], "code long")
    df = spark.createDataFrame([(1,), (2,), (None,)], "code long")

    flagged_df = df.withColumn("listed", joins.is_in_code_list(codes_df, "code"))

    assert to_sorted_rows(flagged_df) == [(1, True), (2, False), (None, False)]
    assert to_sorted_rows(df.filter(joins.is_in_code_list(codes_df, "code"))) == [(1,)]


def test_totals_and_maxima_of_preceding_rows(either_route):
    rng = Random(1)
    groups = ["hot"] * 6 + [None] * 3 + ["warm"]
    rows = [
        (rng.choice(groups), position, rng.choice([None, *range(-9, position)]))
        for position in range(300)
    ]
    rows += [("alone", 0, 5), ("blank", 0, None), ("blank", 1, None)]
    df = either_route.createDataFrame(
        rng.sample(rows, len(rows)), "g string, at int, v int"
    )

    result_df = with_preceding_aggregates(
        df, ["g"], ["at"], totals={"sum": df.v}, maxima={"max": df.v}
    )

    preceding, expected = defaultdict(list), []
    for group, position, value in rows:
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding[group]),
                max(preceding[group], default=None),
            )
        )
        preceding[group] += [] if value is None else [value]
    assert_same_rows(result_df, expected)


def test_skewed_group_is_sliced_with_default_config(spark, capsys):
    df = spark.range(400_000).withColumn("g", col("id") % 1000 == 0)
    counts_df = with_preceding_aggregates(df, ["g"], ["id"], totals={"before": lit(1)})
    summary_df = counts_df.groupBy("g").agg(count_distinct("before"), F.max("before"))

    assert "_slice" in get_final_plan(summary_df, capsys)
    assert to_sorted_rows(summary_df) == [(False, 399_600, 399_599), (True, 400, 399)]


def test_all_skewed_groups_are_sliced(strained, monkeypatch):
    sliced_dfs = []
    original_scan = running._scan_slices
    monkeypatch.setattr(
        running,
        "_scan_slices",
        lambda *args: sliced_dfs.append(args[0]) or original_scan(*args),
    )
    df = strained.range(7_500).withColumn("g", col("id") % 1_500)

    counts_df = with_preceding_aggregates(df, ["g"], ["id"], totals={"before": lit(1)})

    assert sliced_dfs[0].count() == 7_500
    assert to_sorted_rows(counts_df) == [
        (n, n % 1_500, n // 1_500) for n in range(7_500)
    ]


def test_as_of_join_selects_top_ranked_event_up_to_probe_time(either_route):
    rng = Random(2)
    probes, events = (
        [
            (rng.choice([1, 1, 2, None]), rng.choice([*range(9), None]), n)
            for n in range(size)
        ]
        for size in (120, 25)
    )
    joined_df = join_as_of(
        either_route.createDataFrame(probes, "k int, asked int, probe int"),
        either_route.createDataFrame(events, "k int, known int, event int"),
        ["k"],
        probe_time="asked",
        event_time="known",
        ranking=["event"],
    )

    def get_expected_event(key, probe_time):
        candidates = [
            e
            for e in events
            if None not in (*e, probe_time) and e[0] == key and e[1] <= probe_time
        ]
        return max((event for *_, event in candidates), default=None)

    assert_same_rows(
        joined_df, [(*probe, get_expected_event(*probe[:2])) for probe in probes]
    )


def test_exact_medians(either_route):
    rng = Random(3)
    groups = {
        n: [rng.randrange(-20, 20) / 4 for _ in range(n)] for n in (1, 2, 7, 60, 61)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]

    medians_df = exact_medians(
        either_route.createDataFrame(rows, "g int, v double"), ["g"], "v", "m"
    )

    assert_same_rows(
        medians_df, [(group, statistics.median(v)) for group, v in groups.items()]
    )


@pytest.mark.parametrize("few_phones", [0, 16, 1_000])
def test_matches_all_phones_at_edit_distance_one(spark, few_phones):
    rng, alphabet = Random(6), "1 😀"
    texts = ["".join(chars) for n in range(5) for chars in product(alphabet, repeat=n)]
    typed_numbers, known_phones = (
        [(person, text) for person in (9, 60) for text in rng.sample(texts, person)]
        for _ in range(2)
    )
    matches_df = match_phones_one_edit_apart(
        spark.createDataFrame(typed_numbers, "cod_luna long, typed_number string"),
        spark.createDataFrame(known_phones, "cod_luna long, phone string"),
        few_phones,
    )

    def generate_single_edits(text):
        edits = product(range(len(text) + 1), ["", *alphabet], (0, 1))
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        } - {text}

    candidates = [
        (person, text, variant)
        for person, text in typed_numbers
        for variant in generate_single_edits(text)
    ]
    assert_same_rows(
        matches_df.distinct(), [row for row in candidates if row[::2] in known_phones]
    )


def multi_source_bfs(edges, sources):
    """Map each reachable node to (distance, nearest source), breaking ties by lowest source ID."""
    adjacency = defaultdict(list)
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    visited = {node: (0, node) for node in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in visited:
                visited[neighbour] = (visited[node][0] + 1, visited[node][1])
                queue.append(neighbour)
    return visited


@pytest.mark.parametrize("block_edges", [7, 1_000_000])
def test_connected_components_converges_quickly_on_long_chains(
    strained, caplog, block_edges
):
    rng = Random(4)
    sorted_chain = pairwise(range(-500, 500))
    shuffled_chain = pairwise(rng.sample(range(1000, 1500), 500))
    star_edges = ((2**63 - 1, leaf) for leaf in range(2000, 2300))
    random_edges = (rng.sample(range(3000, 3300), 2) for _ in range(200))
    edges = [*sorted_chain, *shuffled_chain, *star_edges, *random_edges, (4000, 4000)]
    edges_df = strained.createDataFrame(edges, "left long, right long")

    with caplog.at_level(logging.INFO, "linekeeper.operators.graph"):
        components_df = connected_components(edges_df, block_edges)

    expected = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(multi_source_bfs(edges, [node]), node)
    assert_same_rows(components_df, expected.items())
    assert caplog.records[-1].args[0] <= 20


@pytest.mark.parametrize(("chain", "block_edges"), [(8, 9), (5_000, 1_000_000)])
def test_nearest_sources_across_blocks_and_along_chains(strained, chain, block_edges):
    rng = Random(5)
    edges_by_component = {
        1: [tuple(rng.sample(range(60), 2)) for _ in range(120)],
        2: list(pairwise(range(100, 100 + chain))),
        3: [(-1, -2), (-2, -3)],
    }
    sources = [*edges_by_component[1][0], edges_by_component[1][9][0], 100]
    rows = [
        (component, *edge)
        for component, edges in edges_by_component.items()
        for edge in edges
    ]

    nearest_df = nearest_sources(
        strained.createDataFrame(rows, "component long, left long, right long"),
        strained.createDataFrame(
            [(s, s) for s in set(sources)], "node long, source long"
        ),
        block_edges,
    )

    expected = multi_source_bfs([row[1:] for row in rows], sources)
    assert_same_rows(
        nearest_df, [(node, *nearest) for node, nearest in expected.items()]
    )


def test_nearest_sources_converges_quickly_on_shuffled_multi_block_chain(spark, caplog):
    rng = Random(7)
    nodes = rng.sample(range(10_000), 1_000)
    leaf_edges = [(rng.choice(nodes), 20_000 + n) for n in range(30)]
    edges = [
        *pairwise(nodes),
        *leaf_edges,
        (nodes[500], nodes[520]),
        (nodes[1], nodes[2]),
    ]
    sources = [nodes[0], nodes[300]]
    rows = [(1, *edge) for edge in edges]

    with caplog.at_level(logging.INFO, "linekeeper.operators.graph"):
        nearest_df = nearest_sources(
            spark.createDataFrame(rows, "component long, left long, right long"),
            spark.createDataFrame([(s, s) for s in sources], "node long, source long"),
            block_edges=100,
        )

    assert_same_rows(
        nearest_df,
        [
            (node, *nearest)
            for node, nearest in multi_source_bfs(edges, sources).items()
        ],
    )
    assert caplog.records[-1].args[0] <= 8
