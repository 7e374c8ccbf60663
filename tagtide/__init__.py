"""Trending-tag leaderboards and related analytics on Apache Spark."""

from tagtide.spec import BoardSpec

__all__ = ["BoardSpec"]
