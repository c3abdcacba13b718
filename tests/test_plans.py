import contextlib
import io
import os
import re

from relgraph.plans import social


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_the_columns_used(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(social.members_by_city(spark, d))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.replace(":bigint", "").replace(":string", "").split(",")) <= {"id", "city"}
                           for s in schemas)


def test_top_cities_use_a_bounded_top_k(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(social.top_friendship_source_cities(spark, d))
    assert "TakeOrderedAndProject" in plan
    friendship_scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "src_id" in s]
    assert friendship_scans and all("weight" not in s and "since" not in s for s in friendship_scans)
