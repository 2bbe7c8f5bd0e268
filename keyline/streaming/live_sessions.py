"""Open sessions of one key, held in streaming state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

SESSION_STATE = "last_offset long, starts array<long>, ends array<long>, counts array<long>"


class LiveSessions:
    """A key's open sessions and its last log position; all times are in milliseconds.

    The log arrives in offset order, so an event at or before the last position is a redelivery.  An event is late
    only when the session that it would belong to has closed: ``gap_ms`` or more have passed since its last event.
    """

    def __init__(self, state: GroupState, gap_ms: int):
        self.gap = gap_ms
        self.last, starts, ends, counts = state.get if state.exists else (-1, [], [], [])
        self.sessions = [tuple(map(int, session)) for session in zip(starts, ends, counts)]

    def add(self, batches: Iterator[pd.DataFrame], stream_time: int) -> None:
        """Take in events (log_offset, t_ms) that arrived when the stream had reached ``stream_time``."""
        events = sorted((int(o), int(t)) for batch in batches for o, t in zip(batch["log_offset"], batch["t_ms"]))
        for offset, t in events:
            if offset <= self.last:
                continue
            self.last = offset
            touching = [s for s in self.sessions if s[0] - self.gap <= t <= s[1] + self.gap]
            start = min([t, *(s[0] for s in touching)])
            end = max([t, *(s[1] for s in touching)])
            if end + self.gap <= stream_time:
                continue
            apart = [s for s in self.sessions if s not in touching]
            self.sessions = sorted([*apart, (start, end, 1 + sum(s[2] for s in touching))])

    def close(self, stream_time: int) -> list[tuple[int, int, int]]:
        """Remove and return the sessions (start, end, count) that have closed by ``stream_time``."""
        closed = [s for s in self.sessions if s[1] + self.gap <= stream_time]
        self.sessions = [s for s in self.sessions if s[1] + self.gap > stream_time]
        return closed

    def save(self, state: GroupState) -> None:
        starts, ends, counts = (list(column) for column in zip(*self.sessions)) if self.sessions else ([], [], [])
        state.update((self.last, starts, ends, counts))
