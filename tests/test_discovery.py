"""Genre paths and album influence against brute force; monthly totals by
deliveries; column profiles; plans of the promotion lookup."""

from __future__ import annotations
from datetime import datetime
from itertools import combinations

import duckdb
import numpy as np
import pytest
from cadenza.plans.marketing import last_promotion_before_purchase
from cadenza.plans.retention import time_to_next_purchase
from cadenza.plans.trends import monthly_revenue
from cadenza.sources.store import load_store
from tests.edge_store import edge_store


def test_promotions_are_looked_up_by_equal_days(spark, data_dir):
    plan = last_promotion_before_purchase(load_store(spark, str(data_dir / "sf0.001")))._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_waiting_counts_those_not_back_yet(spark):
    rows = {(r.country, r.days): (r.at_risk, r.returned, r.waiting_share) for r in time_to_next_purchase(edge_store(spark), "2020-12-31").collect()}
    # USA: one back after 1112 days, one watched for 46; France: back after 95 and 1370 days.
    assert rows == {("USA", 1112): (1, 1, 0.0), ("France", 95): (2, 1, 0.5), ("France", 1370): (1, 1, 0.0)}
