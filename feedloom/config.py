"""Tunable limits and time-to-live settings of the feed system."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

# The snapshot instant of the stored tables; every job takes ``as_of`` explicitly and
# uses this only as its default.
DEFAULT_AS_OF = datetime(2026, 3, 1, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class FeedConfig:
    """Limits of the feed system.

    Defaults follow the behaviour of the write path, the fan-out worker, the feed reader and
    the feature store: 10,000 followers make a celebrity whose posts are not fanned out; a
    mailbox holds 500 entries and expires after 24 idle hours; 100 social and 100 vector
    candidates are retrieved, 150 are scored, 60 are shortlisted and 20 are served with at
    most 2 per author.
    """

    celebrity_cap: int = 10_000
    mailbox_size: int = 500
    mailbox_ttl: timedelta = timedelta(hours=24)
    per_source_limit: int = 100
    lookback: timedelta = timedelta(hours=24)
    max_candidates: int = 150
    page_size: int = 20
    shortlist_factor: int = 3
    max_per_author: int = 2
    dim: int = 384
    preview_chars: int = 200
    user_cache_ttl: timedelta = timedelta(hours=1)
    post_cache_ttl: timedelta = timedelta(hours=2)
    interest_ttl: timedelta = timedelta(hours=24)
    user_view_ttl: timedelta = timedelta(hours=24)
    post_view_ttl: timedelta = timedelta(hours=48)
    affinity_view_ttl: timedelta = timedelta(days=7)
    materialize_before: timedelta = timedelta(hours=24)
    materialize_after: timedelta = timedelta(minutes=1)
    cold_start_seed: str = "feedloom-cold-start"
    media_base_url: str = "/media/"

    @property
    def shortlist_size(self) -> int:
        return self.page_size * self.shortlist_factor

    def with_(self, **changes) -> "FeedConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = FeedConfig()
