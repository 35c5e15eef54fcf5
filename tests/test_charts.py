import math

from clinlake.operators import charts
from tests.support import multiset, create_df, collect_rows

FACTS_SCHEMA = "chart string, x string, y string, amount double"


def test_heatmap_fills_missing_cells_and_scales_values():
    facts = create_df(
        FACTS_SCHEMA,
        [
            ("a", "jan", "w1", 10),
            ("a", "feb", "w2", 9),
            ("a", "feb", "w2", 31),
            ("b", "jan", "w1", 5),
        ],
    )
    assert collect_rows(
        charts.heatmap_cells(facts, "chart", "x", "y", "amount")
    ) == multiset(
        ("a", "jan", "w1", 10, 0.25),
        ("a", "feb", "w1", 0, 0),
        ("a", "jan", "w2", 0, 0),
        ("a", "feb", "w2", 40, 1),
        ("b", "jan", "w1", 5, 0.5),
    )
    cell_counts = charts.heatmap_cells(
        facts.filter("chart = 'b'"), "chart", "x", "y", domain=(0, 4)
    )
    assert collect_rows(cell_counts, "value", "scaled") == multiset((1, 0.25))


def test_stacked_series_follows_given_order():
    facts = create_df(
        FACTS_SCHEMA,
        [
            ("a", "w1", "failed", 20),
            ("a", "w1", "success", 30),
            ("a", "w2", "failed", 70),
        ],
    )
    assert collect_rows(
        charts.stacked_series(facts, "chart", "x", "y", ["success", "failed"], "amount")
    ) == multiset(
        ("a", "w1", "success", 30, 0, 30, 50, 70),
        ("a", "w1", "failed", 20, 30, 50, 50, 70),
        ("a", "w2", "success", 0, 0, 0, 70, 70),
        ("a", "w2", "failed", 70, 0, 70, 70, 70),
    )


def test_radar_profile_includes_all_axes():
    facts = create_df(
        FACTS_SCHEMA, [("a", "II", None, 2), ("a", "I", None, 8), ("a", None, None, 99)]
    )
    axes = create_df(
        "axis string, place int", [("IV", 9), ("I", 1), ("II", 2), ("III", 5)]
    )
    profile = charts.radar_profile(facts, "chart", "x", axes, "amount")
    assert collect_rows(profile, "axis", "angle", "value") == multiset(
        ("I", 0, 1),
        ("II", math.pi / 2, 0.25),
        ("III", math.pi, 0),
        ("IV", 3 * math.pi / 2, 0),
    )


def test_latest_points_keeps_last_n_per_series():
    points = create_df(
        "series string, time int",
        [("long", time) for time in range(1, 26)] + [("short", 7)],
    )
    expected_long_series = [("long", index, index + 6) for index in range(20)]
    assert collect_rows(
        charts.latest_points(points, ["series"], ["time"], 20)
    ) == multiset(*expected_long_series, ("short", 0, 7))
