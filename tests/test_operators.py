"""Tests for the generic operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc_nulls_last

from crosswake.analytics.co_movement import rank_pump_leaders
from crosswake.domain import PUMPING, SLOT
from crosswake.functions.clock import HOUR
from crosswake.operators import overlap, timeline
from crosswake.operators.cooldown import FOLD_LIMIT, cooldown_alerts
from crosswake.operators.graph import find_connected_components, page_rank
from crosswake.operators.ranking import with_rank
from tests.awkward import MICROSECOND
from tests.builders import make_df, session_settings
from tests.compare import assert_same_rows

START = datetime(2024, 3, 9, 20)
EVENT_SCHEMA = "key string, t timestamp_ntz, value int"


def random_events(seed: int, count: int = 300) -> list[tuple]:
    """Generate events on a coarse time grid so ties and exact window boundaries are common."""
    rng = random.Random(seed)
    keys = rng.choices(["busy", "quiet", None, f"only{seed}"], [20, 1, 4, 1], k=count)
    times = [
        START + rng.randrange(150) * SLOT + rng.choice([0, 0, 1]) * MICROSECOND
        for _ in keys
    ]
    return [(key, time, rng.choice([1, 1, 2, None])) for key, time in zip(keys, times)]


@pytest.fixture(scope="module")
def events(spark):
    rows = random_events(1)
    return rows, make_df(spark, rows, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def probes(spark):
    rows = [(key, time) for key, time, _ in random_events(2)]
    return rows, make_df(spark, rows, "key string, t timestamp_ntz")


@pytest.fixture
def hourly_segments(spark):
    """Use one shuffle partition per hour of the week so events cross many segment boundaries."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "168"}):
        yield


@pytest.mark.usefixtures("hourly_segments")
@pytest.mark.parametrize(("ahead", "inclusive"), list(product([False, True], repeat=2)))
def test_as_of_join_finds_nearest_value(events, probes, ahead, inclusive):
    def find_nearest_value(key, time):
        candidates = [
            (-abs(t - time), value)
            for k, t, value in events[0]
            if k == key and value and (inclusive if t == time else (t > time) == ahead)
        ]
        return max(candidates)[1] if candidates else None

    aggs = {"found": F.max("value")}
    result = timeline.join_as_of(
        probes[1], events[1], ["key"], "t", aggs, ahead, inclusive
    )
    assert_same_rows(
        result, [(*probe, find_nearest_value(*probe)) for probe in probes[0]]
    )


@pytest.mark.usefixtures("hourly_segments")
def test_join_totals_as_of_returns_cumulative_sums(events, probes):
    result = timeline.join_totals_as_of(
        probes[1], events[1], ["key"], "t", {"sum": F.sum("value")}
    )
    assert_same_rows(
        result,
        [
            (
                key,
                time,
                sum(value or 0 for k, t, value in events[0] if k == key and t <= time),
            )
            for key, time in probes[0]
        ],
    )


def test_trailing_window_includes_start_and_excludes_end(events, probes):
    expected = []
    for key, time in probes[0]:
        window_times = [
            t for k, t, _ in events[0] if k == key and time - HOUR <= t < time
        ]
        bounds = min(window_times, default=None), max(window_times, default=None)
        expected.append((key, time, len(window_times), *bounds))
    assert_same_rows(
        timeline.with_trailing_event_stats(probes[1], events[1], ["key"], "t", HOUR),
        expected,
    )


@pytest.mark.usefixtures("hourly_segments")
def test_value_runs_span_segments_and_sum_weights(events):
    expected = []
    for key in {key for key, _, _ in events[0]}:
        ordered = sorted((t, value) for k, t, value in events[0] if k == key and value)
        runs = [list(run) for _, run in groupby(ordered, key=lambda event: event[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, run[0][1], run_number, run[0][0], end_time, len(run)))
    counts_df = events[1].dropna(subset="value").groupBy("key", "t", "value").count()
    assert_same_rows(
        timeline.find_value_runs(counts_df, ["key"], "t", "value", ["count"]), expected
    )


@pytest.mark.parametrize(
    "fold_limit", [FOLD_LIMIT, 20], ids=["folded", "busy keys by pointers"]
)
def test_cooldown_is_measured_from_last_alert(events, fold_limit):
    alerts = defaultdict(list)
    for key, time, _ in sorted(events[0], key=lambda event: event[1]):
        if not alerts[key] or time >= alerts[key][-1][1] + HOUR:
            alerts[key].append([key, time, len(alerts[key]) + 1, 0])
        alerts[key][-1][3] += 1
    result = cooldown_alerts(events[1], ["key"], "t", fold_limit=fold_limit)
    assert_same_rows(
        result, [alert for key_alerts in alerts.values() for alert in key_alerts]
    )


def test_ranks_continue_across_range_partitions(spark, events):
    def sort_key(event):
        return -(event[2] or 0), event[1]

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_rank(
            events[1], "key", {"value": desc_nulls_last, "t": asc}, "rank"
        )
    assert_same_rows(
        ranked_df,
        [
            (
                *event,
                1
                + sum(
                    e[0] == event[0] and sort_key(e) < sort_key(event)
                    for e in events[0]
                ),
            )
            for event in events[0]
        ],
    )


def random_sets(seed: int) -> dict[str, set[int]]:
    """Generate clusters of similar sets with one common element; some exceed the sketch size."""
    rng, sets = random.Random(seed), {}
    for cluster, size in enumerate([4, 6, 10, 16, 40, 1500]):
        pool = range(cluster * 3, cluster * 3 + size)
        for member in range(14):
            sets[f"{cluster}-{member}"] = {-1, *rng.sample(pool, rng.randint(1, size))}
    return sets


def make_membership_df(spark, sets: dict[str, set[int]]):
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    return make_df(spark, rows, "id string, element bigint")


@pytest.mark.parametrize(
    ("share", "min_shared"), [(Fraction(1, 4), 3), (Fraction(3, 5), 1)]
)
def test_jaccard_pairs_match_brute_force(spark, share, min_shared):
    sets = random_sets(1)
    expected = [
        (name_a, name_b, len(a), len(b), len(a & b))
        for (name_a, a), (name_b, b) in combinations(sorted(sets.items()), 2)
        if len(a & b) >= max(min_shared, share * len(a | b))
    ]
    threshold = overlap.jaccard_threshold(share)
    result = overlap.find_overlapping_pairs(
        make_membership_df(spark, sets), None, threshold, min_shared, 5
    )
    assert_same_rows(result, expected)


def test_overlaps_between_two_collections_match_brute_force(spark):
    left, right = random_sets(2), random_sets(3)
    expected = [
        (name_a, name_b, len(a), len(b), len(a & b))
        for (name_a, a), (name_b, b) in product(left.items(), right.items())
        if len(a & b) >= max(3, len(a) / 4, len(b) / 4)
    ]
    membership_dfs = make_membership_df(spark, left), make_membership_df(spark, right)
    result = overlap.find_overlapping_pairs(
        *membership_dfs, overlap.mutual_containment_threshold(Fraction(1, 4)), 3
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("market_wide", "size"), [(2, 6), (3, 10)])
def test_elements_common_to_all_sets_do_not_inflate_candidate_pairs(
    spark, monkeypatch, market_wide, size
):
    candidate_dfs, original_fn = [], overlap._meet
    monkeypatch.setattr(
        overlap,
        "_meet",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    n_unique = size - market_wide
    sets = {
        f"{n}": {*range(-market_wide, 0), *range(n * n_unique, (n + 1) * n_unique)}
        for n in range(500)
    }
    membership_df = make_membership_df(spark, sets | {"twin": sets["0"]})
    exact_df = overlap.find_overlapping_pairs(
        membership_df, None, overlap.jaccard_threshold(Fraction(1, 4)), 3
    )
    for result in (exact_df, overlap.find_minhash_pairs(membership_df, 5)):
        assert_same_rows(result, [("0", "twin", size, size, size)])
    assert all(df.filter("id_a <> id_b").count() < len(sets) for df in candidate_dfs)


def test_minhash_pairs_sets_of_different_sizes_sharing_only_frequent_elements(spark):
    large_names = [f"large{n}" for n in range(overlap.CROWD_SETS + 36)]
    rows = [
        (name, element) for name in [*large_names, "small"] for element in range(-40, 0)
    ]
    rows += [
        (name, 60 * n + offset)
        for n, name in enumerate(large_names)
        for offset in range(60)
    ]
    # Give each market different elements so that its hashes differ too.
    rows = [
        (f"{m}{name}", 10_000 * m + element) for m in range(8) for name, element in rows
    ]
    result = overlap.find_minhash_pairs(
        make_df(spark, rows, "id string, element long"), 5
    )
    similar_pairs = result.filter(
        "5 * shared >= 2 * (size_a + size_b - shared)"
    ).collect()
    expected = [
        (f"{m}{name}", f"{m}small", 100, 40, 40)
        for m in range(8)
        for name in large_names
    ]
    assert_same_rows(similar_pairs, expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1400, n) for n in range(1000, 1400)),
        (7, 7),
        (-1, -1),
    ]
    components_df = find_connected_components(
        make_df(spark, edges * 2, "source int, target int")
    )
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((n, 1000) for n in range(1001, 1401)),
    ]
    assert_same_rows(components_df, expected)


def reference_page_rank(weights: dict[tuple, int], iterations: int = 20) -> list[tuple]:
    nodes = {node for edge in weights for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        next_scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node, score in scores.items():
            out_weights = {
                t: w for (s, t), w in weights.items() if s == node
            } or dict.fromkeys(nodes, 1)
            for target, weight in out_weights.items():
                next_scores[target] += 0.85 * score * weight / sum(out_weights.values())
        scores = next_scores
    in_degrees = Counter(target for _, target in weights)
    return [(node, score, in_degrees[node]) for node, score in scores.items()]


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 2): 3, (2, 3): 1, (3, 1): 5, (3, 4): 2, (5, 1): 1},
        {(1, 2): 1, (2, 3): 4, (1, 3): 2},
    ],
    ids=["cycle with a dead end", "no cycle"],
)
def test_page_rank_runs_exactly_twenty_iterations(spark, weights):
    edges = [(*edge, weight) for edge, weight in weights.items()]
    result = page_rank(make_df(spark, edges, "source int, target int, weight int"))
    assert_same_rows(result, reference_page_rank(weights))


def test_empty_graph_returns_no_rows(spark):
    edges_df = make_df(spark, [], "source int, target int, weight int")
    assert (
        page_rank(edges_df).isEmpty() and find_connected_components(edges_df).isEmpty()
    )


def test_pump_leaders_are_ranked_by_next_slot_followers(awkward_inputs):
    pumps_df = awkward_inputs.signals(PUMPING)
    slots_by_coin = defaultdict(set)
    for row in pumps_df.dropna(subset="coin_code").collect():
        slots_by_coin[row.coin_code].add((row.created_time - datetime.min) // SLOT)
    weights = {}
    for (follower, follower_slots), (leader, leader_slots) in product(
        slots_by_coin.items(), repeat=2
    ):
        weight = sum(slot - 1 in leader_slots for slot in follower_slots)
        if follower != leader and weight >= max(
            3, len(follower_slots) / 4, len(leader_slots) / 4
        ):
            weights[follower, leader] = weight
    assert_same_rows(rank_pump_leaders(pumps_df), reference_page_rank(weights))
