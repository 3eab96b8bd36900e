"""Each job with an exact answer equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from reviewlens.plans import content
from reviewlens.streaming import title_counts


POLARITY_JOBS = {"text_polarity", "label_review_sentiment", "polarity_label", "balanced_sentiment_set"}


def test_title_counts_sql_is_plain_aggregate(data_root):
    from tests.oracle import duck_rows

    cols, rows = duck_rows(f"{data_root}/sf0.001", title_counts.TITLE_COUNTS_SQL)
    assert cols == ["title", "review_count", "last_landed_at"]
    assert rows
