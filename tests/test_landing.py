"""Reviews and the product record of their landing time."""

import datetime as dt
import json
from revtrend.plans.landing import reviews_with_product_at_landing
from revtrend.schemas import FEED_LINES_SCHEMA


def day(n):
    return dt.datetime(2014, 7, n, tzinfo=dt.timezone.utc)


def test_a_review_gets_the_record_of_its_time(spark):
    # Made-up deliveries, not in order of time, with a bad line, a repeat and two records at one time.
    def line(line_id, feed, file_name, day_no, **record):
        return (line_id, feed, file_name, line_id, day(day_no), json.dumps(record))

    lines = [
        line(1, "metadata", "m3", 5, asin="p", price=3.0),
        line(2, "metadata", "m1", 2, asin="p", price=1.0, title="t"),
        line(3, "metadata", "m2", 2, asin="p", price=2.0),
        line(4, "metadata", "m2", 2, price=9.0),
        line(5, "review", "r", 1, asin="p", overall=5.0),
        line(6, "review", "r", 2, asin="p", overall=4.0),
        line(7, "review", "r", 4, asin="p", overall="n/a"),
        line(8, "review", "r", 4, asin="p", overall=3.0),
        line(9, "review", "r", 6, asin="p"),
        line(10, "review", "r", 6, asin="q", overall=1.0),
        line(11, "review", "r", 6, overall=1.0),
        (12, "review", "r", 12, day(6), '{"asin": "p", '),
    ]
    got = reviews_with_product_at_landing(spark.createDataFrame(lines, FEED_LINES_SCHEMA)).orderBy("line_id").collect()
    assert [(r.line_id, r.overall, r.price, r.title) for r in got] == [
        (5, 5.0, None, None), (6, 4.0, 2.0, None), (7, None, 2.0, None), (8, 3.0, 2.0, None), (9, None, 3.0, None), (10, 1.0, None, None), (11, 1.0, None, None)
    ]
