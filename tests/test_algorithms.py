"""Test the distributed algorithms against brute-force reference implementations."""

import math
import statistics
from collections import defaultdict
from itertools import combinations
from random import Random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.operators import dealers, guide, market
from forecourt.operators.arrivals import flag_stale
from forecourt.operators.components import connected_components
from forecourt.operators.grid import SpatialGrid
from forecourt.operators.medians import compute_exact_medians
from forecourt.operators.rivals import cheaper_nearby
from forecourt.operators.spelling import generate_candidate_pairs, fuzzy_match_names
from forecourt.sources.inputs import InputTables
from tests.builders import at, make_df, offer, offers
from tests.compare import assert_same_rows, run_sql
from tests.scaling import override_hot_key_threshold, get_executed_plan


def reference_components(nodes, edges) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return set(groups.values())


def group_by_component(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in pairs:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def find_within_two_edits(name: str, candidates) -> list[tuple[int, str]]:
    letters = set(name)
    prefiltered = [
        c for c in candidates if abs(len(c) - len(name)) <= 2 >= len(letters - set(c))
    ]
    return [
        (d, other) for other in prefiltered if (d := edit_distance(name, other)) <= 2
    ]


def distance_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(location: tuple) -> tuple:
        lat, lon = map(math.radians, location)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def test_medians_are_exact(spark):
    rng = Random(1)
    groups = {
        size: [
            rng.choice([1, 2**52, rng.randint(10**6, 10**6 + 20_000)])
            for _ in range(size)
        ]
        for size in range(1, 60)
    }
    groups |= {100: [1, 2**52], 101: [7] * 500, 102: list(range(10**9, 10**9 + 1000))}
    df = make_df(
        spark, "key int, value long", [(k, v) for k in groups for v in groups[k]]
    )
    assert_same_rows(
        compute_exact_medians(df, ["key"], "value"),
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("crowd", [0, 20])
def test_medians_are_exact_for_hot_keys(spark, crowd):
    rng = Random(4)
    groups = {size: [rng.randint(1, 300) for _ in range(size)] for size in range(1, 40)}
    groups |= {100: [1, 2**52], None: [7] * 500, 102: list(range(10**9, 10**9 + 1000))}
    df = make_df(
        spark, "key int, value long", [(k, v) for k in groups for v in groups[k]]
    )
    with override_hot_key_threshold(crowd):
        medians = compute_exact_medians(df, ["key"], "value")
    assert_same_rows(
        medians,
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in groups.items()
        ],
    )


def test_medians_of_small_groups_use_one_shuffle_one_sort_and_no_aggregate(spark):
    df = spark.range(1, 500).withColumn("key", F.col("id") % 50)
    plan = get_executed_plan(compute_exact_medians(df, ["key"], "id"))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


def test_medians_are_evaluated_lazily(spark):
    failing_df = spark.range(1).select(
        "id", F.raise_error(F.lit("read")).cast("long").alias("x")
    )
    assert compute_exact_medians(failing_df.filter("x > 0"), ["id"], "x").columns == [
        "id",
        "size",
        "median",
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2000, 2400)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    labels = connected_components(make_df(spark, "a long, b long", edges)).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert group_by_component(labels) == reference_components(nodes, edges)


def test_fuzzy_match_finds_all_names_within_two_edits(spark):
    rng, letters = Random(3), "abЁ\U0001f697"

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *letters])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    known = {
        "".join(rng.choices(letters, k=size))
        for size in [*range(20), 41]
        for _ in range(3)
    }
    misspelt = {add_typos(name) for name in sorted(known) for _ in range(25)}
    matches_df = fuzzy_match_names(
        make_df(spark, "misspelt string", list(zip(misspelt))),
        make_df(spark, "known string", list(zip(known))),
    )
    expected = [
        (name, other, d)
        for name in misspelt
        for d, other in find_within_two_edits(name, known)
    ]
    assert_same_rows(matches_df, expected)


def make_numbered_names(
    spark, template: str, count: int
) -> tuple[list[list[str]], list]:
    """Generate synthetic names for both join sides that differ only in a six-digit number."""
    rng = Random(count)
    names = [
        [template.format(n) for n in rng.sample(range(10**6), count)] for _ in range(2)
    ]
    columns = ("misspelt string", "known string")
    return names, [
        make_df(spark, column, list(zip(side))) for column, side in zip(columns, names)
    ]


@pytest.mark.parametrize(
    "form", ["официальный дилер velmora {:06d}", "{:06d} velmora motor works"]
)
def test_names_with_long_common_prefix_or_suffix_match_brute_force(spark, form):
    (misspelt, known), dfs = make_numbered_names(spark, form, 150)
    digits = {name: "".join(filter(str.isdigit, name)) for name in misspelt + known}
    pairs = [
        (a, b, edit_distance(digits[a], digits[b])) for a in misspelt for b in known
    ]
    expected = [pair for pair in pairs if pair[2] <= 2]
    assert expected
    assert_same_rows(fuzzy_match_names(*dfs), expected)


def test_long_common_prefix_does_not_cause_cartesian_product(spark):
    _, dfs = make_numbered_names(spark, "официальный дилер velmora {:06d}", 2000)
    pairs_per_key = generate_candidate_pairs(*dfs).groupBy("signature").count()
    total_pairs, max_pairs_per_key = pairs_per_key.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_pairs < 2000**2 / 20 and max_pairs_per_key < 2000


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_unknown_dealers_are_matched_to_closest_name(spark, folders, tables):
    def normalize(name: str) -> str:
        return " ".join(name.lower().split())

    folder = folders[tables]
    names = run_sql(folder, "SELECT dealer_name FROM dealers ORDER BY 1 DESC")
    canonical_names = {normalize(name): name for (name,) in names}
    unknown_dealers = run_sql(
        folder,
        """SELECT creator_name, count(DISTINCT nullif(offer_url, '')) FROM offer_history
           WHERE creator_name NOT IN (SELECT dealer_name FROM dealers UNION SELECT '')
           GROUP BY 1""",
    )
    expected = []
    for name, offer_count in unknown_dealers:
        candidates = [
            (d, canonical_names[key])
            for d, key in find_within_two_edits(normalize(name), canonical_names)
        ]
        distance, suggestion = min(candidates, default=(None, None))
        expected.append((name, offer_count, suggestion, distance))
    inputs = InputTables(spark, folder)
    matches_df = guide.unknown_dealer_matches(inputs.offer_history(), inputs.dealers())
    assert_same_rows(matches_df, expected)


@pytest.fixture(scope="module")
def crowded_places() -> dict[str, tuple[float, float]]:
    """Return dealer coordinates forming dense clusters just within or just out of range of each other.

    Also covers a pole, the antimeridian and randomly scattered points.
    """
    rng, locations = Random(4), []
    cluster_centres = [
        (0.5, 10.0),
        (0.7, 10.2),
        (0.93, 10.43),
        (1.5, 10.9),
        (1.4, 10.0),
    ]
    for lat, lon in [*cluster_centres, (89.9, 0), (5, 179.95)]:
        for _ in range(150):
            angle = rng.uniform(0, 2 * math.pi)
            radius = 0.045 * math.sqrt(rng.random())
            locations.append(
                (lat + radius * math.sin(angle), lon + radius * math.cos(angle))
            )
    locations += [(89.9, 180.0), (5.0, -179.9), *[(0.5, 10.0)] * 30]
    locations += [(rng.uniform(2, 4), rng.uniform(9, 12)) for _ in range(120)]
    return {f"dealer {number}": location for number, location in enumerate(locations)}


@pytest.fixture
def needs_smaller_boxes():
    """Fail the test unless its data makes the spatial grid subdivide at least one box."""
    patcher = mock.patch.object(
        SpatialGrid,
        "smaller_boxes",
        autospec=True,
        side_effect=SpatialGrid.smaller_boxes,
    )
    with patcher as subdivide_spy:
        yield
    assert subdivide_spy.called


def make_dealers_df(spark, locations: dict):
    return make_df(
        spark,
        schemas.DEALERS,
        [(name, "", "", *location) for name, location in locations.items()],
    )


def test_market_areas_in_dense_clusters(spark, crowded_places, needs_smaller_boxes):
    locations = crowded_places
    edges = [
        (a, b)
        for a, b in combinations(locations, 2)
        if distance_km(locations[a], locations[b]) <= 25
    ]
    areas = dealers.dealer_market_areas(
        make_dealers_df(spark, locations), offers(spark)
    ).collect()
    assert_same_rows(
        areas,
        [
            (name, min(area), len(area), 0)
            for area in reference_components(locations, edges)
            for name in area
        ],
    )


def test_cheapest_rival_in_dense_clusters(spark, crowded_places, needs_smaller_boxes):
    rng, locations = Random(5), crowded_places
    listings = [
        (rng.randint(1, 40) + int(20 * locations[name][0]), f"offer {number}", name)
        for number, name in enumerate(rng.choices(list(locations), k=1200))
    ]
    expected = []
    for price, url, name in listings:
        for rival_price, rival_url, rival in sorted(listings):
            if rival != name and distance_km(locations[name], locations[rival]) <= 100:
                expected += [(url, rival_url)] if rival_price < price else []
                break
    offers_df = offers(
        spark, *[offer(url, price, creator_name=name) for price, url, name in listings]
    )
    rivals_df = cheaper_nearby(
        market.get_current_offers(offers_df), make_dealers_df(spark, locations)
    )
    assert_same_rows(rivals_df.select("offer_url", "rival_url"), expected)


def test_running_max_timestamp_carries_across_id_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(6)
    rows = [
        (n**3 - 500, at(hours=n // 10 - rng.choice([0, 0, 30]))) for n in range(300)
    ]
    watermark, expected = at(hours=5), []
    for snapshot_id, timestamp in rows:
        expected.append((snapshot_id, timestamp, watermark, timestamp < watermark))
        watermark = max(watermark, timestamp)
    shuffled_df = make_df(
        session, "snapshot_id long, query_dttm timestamp_ntz", rows
    ).orderBy(F.rand(1))
    assert_same_rows(flag_stale(shuffled_df, at(hours=5)), expected)
