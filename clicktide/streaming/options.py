"""Execution options for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from clicktide.streaming.shards import DEFAULT_SHARDS


class Until(Enum):
    """When a streaming job terminates."""

    STOPPED = "stopped"
    """Keep processing new input until interrupted."""
    CAUGHT_UP = "caught-up"
    """Stop after the available input. Open windows and pending timers carry over to the next run."""
    END_OF_INPUT = "end-of-input"
    """Treat the available input as complete: read it, close all windows, fire all timers and stop."""

    def __str__(self) -> str:
        return self.value


@dataclass(frozen=True)
class StreamOptions:
    """Options shared by all streaming jobs."""

    until: Until = Until.STOPPED
    disorder_ms: int = 0
    """Watermark delay: how far a row may lag the maximum event time without being late."""
    trigger_ms: int = 1000
    """Trigger interval at which a live job polls for new files."""
    max_files_per_trigger: int | None = None
    """Maximum files per micro-batch, used to split up a backlog."""
    replay_rows: int | None = None
    """For bounded input: sort it first, then replay about this many rows at a time."""
    columns: Sequence[str] = ()
    """Maps feed columns to source column names, e.g. ``user_name=name`` and ``ts_ms=timeStamp``."""
    source_format: str = "parquet"
    """parquet, orc, json, or csv with a header."""
    sink_format: str = "parquet"
    """parquet, orc, json or console."""
    state_shards: int = DEFAULT_SHARDS
    """Number of shards for per-user state. Each shard is read and written in full, so allow one
    per few thousand users. Fixed by the first run that uses a given checkpoint directory."""

    def __post_init__(self) -> None:
        if self.replay_rows and self.until is not Until.END_OF_INPUT:
            raise ValueError("only an input that has ended can be put in order")
        if self.state_shards < 1:
            raise ValueError(f"state needs at least one shard, got {self.state_shards}")
        if not all("=" in pair for pair in self.columns):
            raise ValueError(
                f"columns are given as ours=theirs, got {list(self.columns)}"
            )

    @property
    def stored_names(self) -> dict[str, str]:
        """Mapping from feed column name to source column name, parsed from `columns`."""
        return dict(pair.split("=", 1) for pair in self.columns)


LIVE = StreamOptions()
# Replay a stored table as a stream in the job's processing order. End of input closes all windows.
REPLAY = StreamOptions(until=Until.END_OF_INPUT, replay_rows=100_000_000)
