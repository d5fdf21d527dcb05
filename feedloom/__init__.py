"""feedloom: personalised content feeds built as Spark DataFrame jobs.

Every feed for every viewer is computed in one plan: posts are fanned out to follower
mailboxes, candidates are retrieved from mailboxes and by vector similarity, already-seen
posts are removed, candidates are scored, diversified by author and cut into pages.
Feature views, ingest validation, metrics and streaming maintenance jobs share the same
DataFrame-to-DataFrame operators.
"""

from feedloom.config import FeedConfig, DEFAULT_AS_OF

__all__ = ["FeedConfig", "DEFAULT_AS_OF"]
