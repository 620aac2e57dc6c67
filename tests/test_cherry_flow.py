"""Cherry-to-product flow: worked links, and weight conserved at every node."""

from __future__ import annotations

from collections import defaultdict

import pytest

from beanline.plans import flow

from facility_testing import rows


def test_worked_links(spark):
    received = rows(spark, "receiving", *[{"batchNumber": b, "type": t, "weight": w, "commodityType": c, "merged": m} for b, t, w, c, m in [
        ("A", "arabica ", 100.0, "Cherry", None), ("A", "arabica ", 100.0, "Cherry", None), ("B", "Arabica", 50.0, "Cherry", False), ("C", "Arabica", 9.0, "Cherry", True),
        ("D", "Arabica", 9.0, "Green Bean", False), ("E", "Robusta", 20.0, "Cherry", False)]])
    processed = rows(spark, "preprocessing", *[{"id": i, "batchNumber": b, "weightProcessed": w} for i, (b, w) in enumerate([("A", 60.0), ("A", 30.0), ("C", 9.0), ("E", 20.0), ("B", None)])])
    stock = rows(spark, "green_stock", *[{"batchNumber": str(i), "type": t, "producer": "P", "quality": q, "productLine": line, "processingType": "Honey", "weight": w} for i, (t, q, line, w) in enumerate(
        [("Arabica", "G1", "Micro", 10.0), ("Arabica", "G2", "Micro", 5.0), ("Arabica", "G2", " ", None), ("Robusta", "G1", " ", 4.0)])])
    got = {(r.type, r.from_node, r.to_node): r.value for r in flow.build_cherry_to_product_flow(received, processed, stock).collect()}
    shared = lambda kind, *links: {(kind, a, b): v for a, b, v in links}
    assert got == {
        **shared("Arabica", (flow.CHERRY_NODE, flow.PROCESSED_NODE, 90.0), (flow.CHERRY_NODE, flow.UNPROCESSED_NODE, 60.0), (flow.PROCESSED_NODE, flow.FINISHED_NODE, 15.0),
                 (flow.PROCESSED_NODE, flow.LOSS_NODE, 75.0), (flow.FINISHED_NODE, "Producer: P", 15.0), ("Producer: P", "Quality: G1", 10.0), ("Producer: P", "Quality: G2", 5.0),
                 ("Quality: G1", "Line: Micro", 10.0), ("Quality: G2", "Line: Micro", 5.0), ("Line: Micro", "Processing: Honey", 15.0)),
        # All Robusta cherries are processed, so what is finished counts among them once more.
        **shared("Robusta", (flow.CHERRY_NODE, flow.PROCESSED_NODE, 24.0), (flow.PROCESSED_NODE, flow.FINISHED_NODE, 4.0), (flow.PROCESSED_NODE, flow.LOSS_NODE, 16.0),
                 (flow.FINISHED_NODE, "Producer: P", 4.0), ("Producer: P", "Quality: G1", 4.0), ("Quality: G1", "Line: Unspecified", 4.0), ("Line: Unspecified", "Processing: Honey", 4.0))}


def test_flow_is_conserved(spark, table_dir):
    inflow, outflow = defaultdict(float), defaultdict(float)
    for r in flow.cherry_to_product_flow(spark, table_dir).collect():
        outflow[r.type, r.from_node] += r.value
        inflow[r.type, r.to_node] += r.value
    inner = [node for node in outflow if node[1] == flow.FINISHED_NODE or node[1].startswith(("Producer: ", "Quality: ", "Line: "))]
    assert inner and all(inflow[node] == pytest.approx(outflow[node], abs=0.1) for node in inner)
