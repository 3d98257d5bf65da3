"""DataFrame -> DataFrame operators. Every grouping, join, rank and limit is
keyed by account (posts) or brand (search hits), so one job covers all of them."""
