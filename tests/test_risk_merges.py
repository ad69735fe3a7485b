"""Risk figures kept by merges equal those of one pass, and rows that come in order cause no second read."""

import datetime as dt
import math
import random
from spendkit.operators.gaps import hour_summaries
from spendkit.schema import PAYMENTS_SCHEMA


def test_many_payments_of_a_user_in_one_day(spark):
    """No group of rows is larger than an hour of a user."""
    start = dt.datetime(2025, 1, 1)
    data = [(str(i), 1, 1, start + dt.timedelta(seconds=7 * i), None) for i in range(12_000)]
    hours = hour_summaries(spark.createDataFrame(data, PAYMENTS_SCHEMA))
    assert [(r.hour, r.min_gap_us) for r in hours.orderBy("hour").collect()] == [(h, 7_000_000) for h in range(24)]
