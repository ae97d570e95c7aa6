"""What the stream keeps of an impression, and when it forgets it."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

from armlift.streaming.impression_stream import _DAY_MS, ImpressionGroups, ImpressionRows


class Store(dict):
    """Stands in for Spark's state store and timers."""

    def __init__(self):
        self.timers = set()

    def getMapState(self, *_):
        return SimpleNamespace(
            getValue=lambda key: self.get(key), updateValue=self.__setitem__, removeKey=self.pop, iterator=lambda: iter(self.items())
        )

    def registerTimer(self, at):
        self.timers.add(at)


def row(uid, number, day, line_no=None, billed=None, revenue=None):
    return SimpleNamespace(
        show_uid=uid, id=number, day_no=day, line_no=line_no, billed=billed, revenue=revenue, landed=day * 10
    )


def test_an_impression_is_corrected_and_forgotten_after_its_order_window():
    store, impressions = Store(), ImpressionRows(order_lag_days=7, accept_days=10)
    impressions.init(store)
    feed = lambda *rows: [tuple(r)[3:] for r in impressions.handleInputRows(None, rows, None)]
    line = row("a", 5, 104, 1, 1, Decimal("3.50"))
    assert feed(line) == []  # an order before its event
    event = row("a", 1, 100)
    (found,) = feed(event)
    assert found[1:] == (1, 1, 1, Decimal("3.50"))
    assert feed(event, line) == []  # replayed copies change nothing
    (found,) = feed(row("a", 2, 96), row("b", 3, 100))[:1]
    assert found[1:] == (2, 0, 0, 0)  # an earlier event moves the window away from the order
    assert set(store) == {("a",), ("b",)} and max(store.timers) == 117 * _DAY_MS

    def expire(day):
        list(impressions.handleExpiredTimer(None, None, SimpleNamespace(getExpiryTimeInMs=lambda: day * _DAY_MS)))
        return set(store)

    assert expire(112) == {("a",), ("b",)}
    assert expire(113) == {("b",)}
    assert expire(117) == set()


def test_a_group_calls_the_state_store_once_for_all_its_impressions():
    calls = []

    class Value:
        stored = None

        def get(self):
            calls.append("get")
            return self.stored

        def update(self, value):
            calls.append("update")
            self.stored = value

        def clear(self):
            self.stored = None

    value, timers = Value(), set()
    groups = ImpressionGroups(ImpressionRows(order_lag_days=7, accept_days=10))
    groups.init(SimpleNamespace(getValueState=lambda *_: value, registerTimer=timers.add))
    found = list(groups.handleInputRows(None, [row(f"u{n}", n, 100) for n in range(50)], None))
    assert len(found) == 50 and calls == ["get", "update"]
    (again,) = groups.handleInputRows(None, [row("u7", 7, 100), row("u8", 60, 101)], None)
    assert (again.show_uid, again.version, again.cart_events) == ("u8", 2, 2)
    assert timers == {117 * _DAY_MS}
    list(groups.handleExpiredTimer(None, None, SimpleNamespace(getExpiryTimeInMs=lambda: 117 * _DAY_MS)))
    assert value.stored is None
