"""Plans of the join-heavy jobs hold no cartesian product, nested loop or Python function."""

import contextlib
import io

import pytest

from kmpost.plans import facility, milestone
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("job", [facility.search_by_name, facility.search_any, facility.score_facilities,
                                 milestone.join_points_on_tracks, milestone.join_bounding_boxes,
                                 milestone.locate_milestones, milestone.mileage_gaps])
def test_no_pairwise_or_python_operators(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_track_filters_reach_the_scan(spark):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        milestone.filter_tracks(spark, data_dir("sf0.001")).explain("formatted")
    pushed = [line for line in text.getvalue().splitlines() if "PushedFilters" in line]
    assert pushed and "IsNotNull(ref)" in pushed[0] and "GreaterThan(osm_id,0)" in pushed[0]
