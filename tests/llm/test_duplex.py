"""Test that a worker reads ahead while its write is blocked. Integers stand in for batches."""

import time
from threading import Event

import pytest

from meterworks.llm.duplex import reading_on


def doubled(numbers):
    return (2 * number for number in numbers)


def test_read_ahead_avoids_deadlock_and_preserves_order():
    read_events = [Event() for _ in range(6)]
    results = reading_on(
        doubled,
        (event.set() or n for n, event in enumerate(read_events)),
        patience=0.01,
    )
    assert next(results) == 0
    assert read_events[3].wait(30)
    assert list(results) == [2, 4, 6, 8, 10]


def test_read_ahead_backs_off_exponentially_for_slow_consumer():
    numbers = iter(range(1_000))
    start_time = time.monotonic()
    results = reading_on(doubled, numbers, patience=0.001)
    next(results)
    time.sleep(0.2)
    next(results)
    assert 0.001 * 2 ** (next(numbers) - 2) <= time.monotonic() - start_time


def test_input_error_during_read_ahead_propagates():
    input_failed = Event()

    def failing_input():
        yield 1
        input_failed.set()
        raise EOFError

    results = reading_on(doubled, failing_input(), patience=0.01)
    assert next(results) == 2 and input_failed.wait(30)
    with pytest.raises(EOFError):
        next(results)


def test_empty_input_returns_no_results():
    assert list(reading_on(doubled, iter([]))) == []
