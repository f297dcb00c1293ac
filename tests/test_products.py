"""Product documents of made-up reviews, and of the tables against a direct calculation."""

import os
from collections import defaultdict

import pytest

from logtally.plans import products as P


def direct(reviews, meta):
    """The documents, worked out on plain lists."""
    def low(value):
        return (value is not None, value if value is not None else 0)

    current = {}
    for r in reviews:
        votes = (r["helpful"][0] if r["helpful"] else None) or 0
        order = (r["unixReviewTime"], low(r["overall"]), (r["reviewText"] is not None, (r["reviewText"] or "").encode()), (r["summary"] is not None, (r["summary"] or "").encode()), votes)
        key = r["reviewerID"], r["asin"]
        if key not in current or order > current[key][0]:
            current[key] = order, votes, r
    out = {asin: ([], [], 0, None, []) for asin in {r["asin"] for r in reviews} | {m["asin"] for m in meta}}
    by_item, names = defaultdict(list), defaultdict(lambda: (set(), set()))
    for _, votes, r in current.values():
        by_item[r["asin"]].append((-votes, -r["unixReviewTime"], r["reviewerID"], r["overall"], r["summary"]))
    for m in meta:
        names[m["asin"]][0].update({m["title"]} - {None})
        names[m["asin"]][1].update(set(m["categories"] or []) - {None})
    for asin in out:
        own = sorted(by_item[asin], key=lambda r: r[:3])
        mean = sum(r[3] or 0 for r in own) / len(own) if own else None
        titles, categories = (sorted(s, key=str.encode) for s in names[asin])
        out[asin] = (titles, categories, len(own), mean, [(r[2], r[3], r[4], -r[0]) for r in own[:3]])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_of_the_tables(spark, data_root, scratch, folder):
    tables = {}
    for name in ("reviews", "product_meta"):
        table = spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))
        tables[name] = [r.asDict() for r in table.collect()]
        table.write.json(f"{scratch}/{name}")
        table.limit(5).write.mode("append").json(f"{scratch}/{name}")  # repeated documents change nothing
    for _ in range(2):
        P.store_product_documents(spark, f"{scratch}/reviews", f"{scratch}/product_meta", f"{scratch}/out")
    found = P.read_product_documents(spark, f"{scratch}/out").collect()
    expected = direct(tables["reviews"], tables["product_meta"])
    assert len(found) == len(expected)
    for r in found:
        titles, categories, reviews, mean, top = expected[r.asin]
        assert (r.titles, r.categories, r.reviews, [tuple(t) for t in r.top_reviews]) == (titles, categories, reviews, top)
        assert r.avg_rating == pytest.approx(mean)
