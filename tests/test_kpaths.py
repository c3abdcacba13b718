import random

import pytest
from pyspark.sql import functions as F
from relgraph.plans import introductions as intro
from tests import brute
from tests.graphs import GOLDEN_NODES, GOLDEN_TIES, write_intro_tables


def _brute_k(adj, s, t, k, max_hops):
    chains = [p for p in brute.simple_paths(adj, s, max_hops) if p[-1] == t and len(p) > 1]
    ranked = sorted((brute.path_cost(adj, p), len(p) - 1, p) for p in chains)
    return ranked[:k]


def test_golden_warm_chain_table(spark, tmp_path):
    d = write_intro_tables(spark, str(tmp_path), GOLDEN_NODES, GOLDEN_TIES)
    rows = intro.warm_chain_table_refresh(spark, d).where(F.col("rank") == 1).collect()
    got = {(r.source, r.target): " ".join(r.path) for r in rows}
    assert got[("s1", "c1")] == "s1 p1 p6 c1"
    assert got[("s3", "c1")] == "s3 p5 p4 p6 c1"
    assert len(got) == 9
