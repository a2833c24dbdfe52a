"""Edges of the day-based reports, and sketched seller counts against exact ones."""

import datetime as dt

import pytest

from tidemark.plans import trends
from tidemark.sources.tables import ORDERS_SCHEMA

DAY = dt.datetime(2020, 3, 1, 12)


def days(n):
    return dt.timedelta(days=n)


def test_open_orders_of_a_few_orders(spark):
    def order(name, status, placed, delivered, extracted=0):
        return (name, "c", status, placed, delivered, DAY + days(extracted))

    rows = [order("a", "shipped", DAY, None), order("a", "delivered", DAY, DAY + days(2), 1), order("open", None, DAY + days(1), None),
            order("early", "delivered", DAY + days(1), DAY - days(3)), order("gone", "canceled", DAY - days(9), None),
            order("lost", "delivered", DAY, None), order("no time", "shipped", None, DAY)]
    orders = spark.createDataFrame(rows * 2, ORDERS_SCHEMA)
    got = [tuple(r) for r in trends.open_orders(orders).orderBy("calendar_date").collect()]
    assert got == [(dt.date(2020, 3, 1), 1, 0, 1), (dt.date(2020, 3, 2), 2, 0, 2), (dt.date(2020, 3, 3), 0, 1, 1)]
    assert trends.open_orders(orders.limit(0)).collect() == []


def test_a_spell_ends_after_exactly_thirty_days(spark):
    times = [DAY, DAY + days(30) - dt.timedelta(microseconds=1), DAY + days(60), DAY + days(60)]
    units = spark.createDataFrame([(str(i), None, at) for i, at in enumerate(times)], "order_id string, seller_id string, placed_at timestamp_ntz")
    got = [tuple(r)[1:] for r in trends.activity_spells(units).orderBy("spell_start").collect()]
    assert got == [(times[0], times[1], 2, pytest.approx((times[2] - times[1]) / days(1))), (times[2], times[2], 2, None)]
