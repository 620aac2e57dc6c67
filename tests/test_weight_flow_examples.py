"""Worked examples of the weight-flow rules on small hand-built batches."""

from __future__ import annotations

import datetime as dt

from beanline.plans import flow
from beanline.sources import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 2, 0, tzinfo=dt.timezone.utc)


def _tables(spark, batches, grades=()):
    """Build the five stage tables from {batch: (receiving, preprocessing, wet mill, drying, dry mill)}
    weights and (parent batch, grade, weight) lots; a weight of 0 means no row for that stage."""
    rec, prep, wm, dm = [], [], [], []
    for i, (b, (r, p, w, d, m)) in enumerate(batches.items()):
        rec.append((b, 1, "F", float(r), 1, "Arabica", "P", None, None, None, "Cherry", T0, None, 0, None, None, "Natural", T0))
        if p:
            prep.append((i, b, float(p), None, T0, "P", None, "Natural", None, None, None, None, None, T0))
        for stage, v in (("wetmill", w), ("drying", d)):
            if v:
                wm.append((len(wm), b, stage, None, "P", 1, float(v), T0.date(), T0))
        if m:
            dm.append((i, b, None, "Bagging", "P", "G1", float(m), float(m), None, None, T0, None))
    lots = [(f"{p}-{g}-{i}", p, None, "Arabica", None, None, "P", g, float(w), 1, T0) for i, (p, g, w) in enumerate(grades)]
    return (spark.createDataFrame(rec, SCHEMAS["receiving"]), spark.createDataFrame(prep, SCHEMAS["preprocessing"]),
            spark.createDataFrame(wm, SCHEMAS["weight_measurements"]), spark.createDataFrame(dm, SCHEMAS["dry_mill_events"]),
            spark.createDataFrame(lots, SCHEMAS["green_stock"]))


def _links(df):
    return {(r.from_node, r.to_node): r.value for r in df.collect()}


def test_full_path_with_grades_and_dry_mill_loss(spark):
    t = _tables(spark, {"B1": (1000, 950, 900, 800, 750)}, [("B1", "G1", 400), ("B1", "G2", 300)])
    links = _links(flow.build_batch_flow_links(*t))
    assert links[("Receiving", "Preprocessing")] == 950
    assert links[("Dry Mill", "Stored: G1")] == 400
    assert links[("Dry Mill", "Stored: G2")] == 300
    assert links[("Dry Mill", "Dry Mill Loss")] == 50


def test_zero_stage_is_skipped_per_batch(spark):
    t = _tables(spark, {"B1": (1000, 0, 900, 800, 0)})
    links = _links(flow.build_batch_flow_links(*t))
    assert ("Receiving", "Wet Mill") in links
    assert not any("Preprocessing" in k[0] or "Preprocessing" in k[1] for k in links)


def test_heavier_later_stage_is_reordered(spark):
    t = _tables(spark, {"B1": (200, 0, 200, 250, 0)})
    df = flow.build_batch_flow_links(*t)
    links = _links(df)
    assert links == {("Receiving", "Drying"): 250, ("Drying", "Wet Mill"): 200, ("Drying", "Drying Loss"): 50}
    assert {r.reordered_batches for r in df.collect()} == {1}


def test_shortcut_from_receiving_to_dry_mill(spark):
    t = _tables(spark, {"B1": (300, 0, 0, 0, 280)}, [("B1", "G1", 250)])
    links = _links(flow.build_batch_flow_links(*t))
    assert links == {("Receiving", "Dry Mill"): 280, ("Receiving", "Receiving Loss"): 20,
                     ("Dry Mill", "Stored: G1"): 250, ("Dry Mill", "Dry Mill Loss"): 30}


def test_loss_link(spark):
    t = _tables(spark, {"B1": (1000, 800, 0, 0, 0)})
    assert _links(flow.build_batch_flow_links(*t)) == {("Receiving", "Preprocessing"): 800,
                                                       ("Receiving", "Receiving Loss"): 200}


def test_links_are_summed_over_batches(spark):
    t = _tables(spark, {"B1": (100, 90, 0, 0, 0), "B2": (200, 180, 0, 0, 0)})
    links = _links(flow.build_batch_flow_links(*t))
    assert links[("Receiving", "Preprocessing")] == 270
    assert links[("Receiving", "Receiving Loss")] == 30


def test_facility_rollup_keeps_zero_middle_stages(spark):
    t = _tables(spark, {"B1": (100, 90, 80, 70, 60), "B2": (200, 180, 0, 0, 0)}, [("B1", "G1", 50)])
    links = _links(flow.build_weight_flow_sankey(*t))
    assert links[("Preprocessing", "Wet Mill")] == 80
    assert links[("Wet Mill", "Drying")] == 70
    assert links[("Dry Mill", "Stored: G1")] == 50
    # Fermentation (always 0) sorts last, so the chain turns the whole dry-mill weight into a loss
    # (60) and the grade remainder adds 10.
    assert links[("Dry Mill", "Dry Mill Loss")] == 70
    assert ("Dry Mill", "Fermentation") not in links


def test_no_flow_without_received_weight(spark):
    t = _tables(spark, {"B1": (0, 50, 0, 0, 0)})
    assert flow.build_weight_flow_sankey(*t).count() == 0
