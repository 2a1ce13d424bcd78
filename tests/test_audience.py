"""Related pages don't depend on how many broad readers are set apart."""

import random

import pytest

from adstar.plans.audience import most_shared


def by_hand(reads, keep):
    """All pages compared with all others."""
    readers = {}
    for user, page in reads:
        if user is not None and page is not None:
            readers.setdefault(page, set()).add(user)
    rows = []
    for page, own in readers.items():
        others = [(-len(own & r) / len(own | r), -len(own & r), other) for other, r in readers.items() if other != page and len(own & r) > 1]
        rows += [(page, i + 1, other, -common, -similarity) for i, (similarity, common, other) in enumerate(sorted(others)[:keep])]
    return sorted(rows)


@pytest.mark.parametrize("broad", [0, 1, 3, 8])
def test_equals_comparing_all_pages(spark, broad):
    draw = random.Random(5)
    # Four crawlers read most of 60 pages, 30 users a few each; some keys are missing and rows repeat.
    reads = [(user, page) for user in range(4) for page in range(60) if draw.random() < 0.7]
    reads += [(draw.randrange(4, 34), draw.randrange(60)) for _ in range(120)] + [(None, 1), (1, None), (None, None)]
    events = spark.createDataFrame(reads + reads[:50], "user_sk bigint, content_sk bigint")
    assert sorted(map(tuple, most_shared(events, keep=3, broad_readers=broad).collect())) == by_hand(reads, 3)


def test_no_readers(spark):
    assert most_shared(spark.createDataFrame([], "user_sk bigint, content_sk bigint")).collect() == []
