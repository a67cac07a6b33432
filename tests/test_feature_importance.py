"""The importance of every encoded feature of a small forest."""

from flightlens.operators import model as M
from flightlens.plans import runs


def test_importances_cover_all_slots_and_add_up(spark, folder):
    rows = runs.training_set(spark, folder)
    got = M.feature_importance(M.train_delay_model(rows, num_trees=3, max_depth=4)).collect()
    codes = {(c, r[c]) for c in ("airline", "origin_airport", "destination_airport") for r in rows.select(c).distinct().collect()}
    numbers = {(c, None) for c in ("scheduled_dep_hour", "day_of_week", "month", "duration")}
    assert len(got) == len(codes | numbers) and {(r.feature, r.category) for r in got} == codes | numbers
    assert abs(sum(r.importance for r in got) - 1) < 1e-6 and min(r.importance for r in got) == 0
