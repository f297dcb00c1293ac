"""Influence scores against an exact solution, and word profiles against direct counts."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from logtally.plans.authors import author_influence, score_authors
from logtally.sources import schemas
from logtally.streaming.profiles import read_author_profiles, start_author_profiles

COLUMNS = "post_id bigint, author string, lang string, text string, posted_at timestamp_ntz"


def exact(posts):
    """Mentions and scores from a linear system over all handles."""
    once = {p[0]: p for p in posts if p[1] is not None}.values()
    weights = Counter()
    for _, author, _, text, _ in once:
        for handle in {m.lower() for m in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or "")} - {author.lower()}:
            weights[author.lower(), handle] += 1
    names = sorted({p[1].lower() for p in once} | {v for _, v in weights})
    place = {name: i for i, name in enumerate(names)}
    n = len(names)
    follow = np.zeros((n, n))
    for (u, v), w in weights.items():
        follow[place[v], place[u]] = w
    totals = follow.sum(axis=0)
    follow = np.where(totals > 0, follow / np.maximum(totals, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    by = Counter(v for _, v in weights)
    return {name: (by[name], scores[i]) for name, i in place.items()}


def agree(found, expected):
    assert {r.author: r.mentioned_by for r in found} == {name: by for name, (by, _) in expected.items()}
    assert sum(r.score for r in found) == pytest.approx(1)
    for r in found:
        assert r.score == pytest.approx(expected[r.author][1], rel=1e-7)


def test_influence_of_a_few_authors(spark):
    # Made-up posts: a ring, a self-mention, a mail address, a silent favourite, a repeated post, a closed account.
    posts = [
        (1, "Ann", "en", "hi @bob and @BOB, see @cleo", None),
        (1, "Ann", "en", "hi @bob and @BOB, see @cleo", None),
        (2, "bob", "en", "@ann! @bob ann@cleo.example", None),
        (3, "cleo", None, "(@ann) @silent_1", None),
        (4, "dan", "en", "nobody @ all", None),
        (5, None, "en", "@dan", None),
        (6, "eve", "en", None, None),
        (7, "ANN", "en", "@silent_1-2", None),
    ]
    table = spark.createDataFrame(posts, COLUMNS)
    agree(score_authors(table).collect(), exact(posts))
    lonely = score_authors(table.where("author IN ('dan', 'eve')")).collect()
    assert sorted(map(tuple, lonely)) == [("dan", 0, 0.5), ("eve", 0, 0.5)]
    assert score_authors(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_over_the_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    posts = [tuple(r) for r in spark.read.schema(schemas.POSTS).parquet(f"{base}/posts.parquet").collect()]
    agree(author_influence(spark, base).collect(), exact(posts))


def test_profiles_count_every_post_once_across_restarts(spark, scratch):
    # Made-up posts in three deliveries; post 1 comes again in the second.
    deliveries = [
        [(1, "Ann", "EN", "red fox the red", None), (2, "bob", "en", "Red hen", None), (3, None, "en", "red", None)],
        [(1, "Ann", "EN", "red fox the red", None), (4, "ann", None, "fox!", None), (5, "ann", "en", "the", None)],
        [(6, "ANN", "en", "hen hen", None), (7, "bob", None, "owl fox", None), (8, "bob", None, None, None)],
    ]
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("posts", "out", "checkpoint"))
    for rows in deliveries:
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(source)
        start_author_profiles(spark, source, out, checkpoint, ["the"]).awaitTermination()
    found = {(r.author, r.lang, r.word): (r.cnt, round(r.share, 6), round(r.lift, 6)) for r in read_author_profiles(spark, out).collect()}
    assert found == {
        ("ann", "en", "red"): (2, 0.4, round(0.4 / (3 / 7), 6)),
        ("ann", "en", "fox"): (1, 0.2, round(0.2 / (1 / 7), 6)),
        ("ann", "en", "hen"): (2, 0.4, round(0.4 / (3 / 7), 6)),
        ("bob", "en", "red"): (1, 0.5, round(0.5 / (3 / 7), 6)),
        ("bob", "en", "hen"): (1, 0.5, round(0.5 / (3 / 7), 6)),
        ("ann", None, "fox"): (1, 1.0, 1.5),
        ("bob", None, "owl"): (1, 0.5, 1.5),
        ("bob", None, "fox"): (1, 0.5, 0.75),
    }
