"""API for keyed stateful processing: row and timer handlers that share per-key state."""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any


class KeyContext:
    """Gives a handler access to the current key's state, timers and output.

    `state` is managed by the handler: any JSON-serializable value, or None for no state. A key
    with no state and no timers is evicted.

    `watermark_ms` is the last millisecond that event time has passed. It is None before the first
    watermark, and for timers fired only by the end of input. With processing-time timers,
    `now_ms` holds the wall-clock time instead.
    """

    __slots__ = ("key", "state", "watermark_ms", "now_ms", "_timers", "_queue", "_emit")

    def __init__(
        self,
        key: tuple,
        emit: Callable[[tuple], None],
        saved_state: str | None = None,
        saved_timers: Iterable[int] = (),
    ) -> None:
        self.key = key
        self.state: Any = None if saved_state is None else json.loads(saved_state)
        self.watermark_ms: int | None = None
        self.now_ms: int | None = None
        self._timers = set(saved_timers)
        self._queue = sorted(self._timers)
        self._emit = emit

    def emit(self, *values: Any) -> None:
        """Emit an output row: the key, followed by `values` in the order of the handlers' schema."""
        self._emit(self.key + values)

    def set_timer(self, due_ms: int) -> None:
        """Register a timer that fires once time passes `due_ms`. Duplicate timers are ignored."""
        if due_ms not in self._timers:
            self._timers.add(due_ms)
            heapq.heappush(self._queue, due_ms)

    def cancel_timer(self, due_ms: int) -> None:
        """Cancel the timer at `due_ms`, if there is one."""
        self._timers.discard(due_ms)

    def fire_timers(self, before_ms: int, on_timer: TimerHandler) -> None:
        """Call `on_timer` for each timer earlier than `before_ms`, in timestamp order."""
        while self._queue and self._queue[0] < before_ms:
            due_ms = heapq.heappop(self._queue)
            if due_ms in self._timers:
                self._timers.remove(due_ms)
                on_timer(due_ms, self)

    def save(self) -> tuple[str | None, list[int]] | None:
        """Return the state as JSON and the sorted pending timers, or None if the key has neither."""
        if self.state is None and not self._timers:
            return None
        return None if self.state is None else json.dumps(self.state), sorted(
            self._timers
        )


RowHandler = Callable[[dict[str, Any], KeyContext], None]
TimerHandler = Callable[[int, KeyContext], None]


@dataclass(frozen=True)
class Handlers:
    """Per-key row and timer handlers, with the DDL schema of the values they emit.

    `on_row` receives each row as a dict of its non-key columns. Handlers must depend only on
    their arguments and have no side effects, since they may run more than once.
    """

    on_row: RowHandler
    on_timer: TimerHandler
    schema: str


def dispatch_by_side(tag_col: str = "side", /, **handlers: RowHandler) -> RowHandler:
    """Return a row handler for connected feeds that dispatches each row to its side's handler."""
    return lambda row, context: handlers[row[tag_col]](row, context)
