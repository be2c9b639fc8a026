"""How the ratings cube counts reviewers."""

import re

from revtrend.plans.cube import ratings_cube


def test_reviewers_are_counted_level_by_level(spark):
    # Made-up reviews of one product with two categories.
    reviews = spark.createDataFrame([("a", "r1", 0, 5.0), ("a", "r2", 0, 3.0)], "asin string, reviewerID string, unixReviewTime long, overall double")
    metadata = spark.createDataFrame([("a", [["x", "y"]], "b")], "asin string, categories array<array<string>>, brand string")
    cube = ratings_cube(spark, reviews, metadata)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and not re.search(r"Aggregate \[[^\]]*reviewerID[^\n]*\n[ :+-]*Union", plan)
    assert cube.count() == 12 and {r.reviewers for r in cube.collect()} == {2}
