"""Token budgets of a source tree against a recursive calculation, and the draw itself."""

import pytest
from pyspark.sql import functions as F

from logtally.llm.mixing import leaf_budgets, mix, source_mixture, with_epochs

LEAVES = [
    ("web", "en", "a", 100), ("web", "en", "b", 1000), ("web", "de", "a", 50), ("web", None, "c", 10),
    ("books", "en", "d", 4000), ("books", "fr", "d", 30), ("books", "fr", None, 700), ("code", "en", "e", 5),
]
WEIGHTS = {("web",): 3.0, ("books", "fr"): 2.0, ("web", "en", "b"): 4.0, ("code",): 0.5}


def filled(children, budget):
    """Split ``budget`` over {name: (capacity, weight)}: who is full leaves the rest to the others."""
    out, open_ = {}, dict(children)
    while open_:
        total = sum(w for _, w in open_.values())
        full = {k for k, (c, w) in open_.items() if c <= budget * w / total}
        if not full:
            return out | {k: budget * w / total for k, (_, w) in open_.items()}
        for k in full:
            out[k] = open_.pop(k)[0]
        budget -= sum(out[k] for k in full)
    return out


def budgets(path, budget, epochs):
    depth = len(path)
    if depth == 3:
        return {path: budget}
    children = {}
    for leaf in LEAVES:
        if leaf[:depth] == path:
            name = leaf[: depth + 1]
            capacity = children.get(name, (0, 0))[0] + leaf[3] * epochs
            children[name] = (capacity, WEIGHTS.get(name, 1.0))
    out = {}
    for name, part in filled(children, budget).items():
        out |= budgets(name, part, epochs)
    return out


@pytest.mark.parametrize("share, epochs", [(0.1, 1), (0.5, 1), (0.9, 2), (1.0, 4), (5.0, 2)])
def test_shortages_go_to_siblings_before_ancestors(spark, share, epochs):
    leaves = spark.createDataFrame(LEAVES, "domain string, lang string, source string, tokens bigint")
    rows = leaf_budgets(leaves, share, WEIGHTS, epochs).collect()
    expected = budgets((), sum(x[3] for x in LEAVES) * share, epochs)
    assert {(r.domain, r.lang, r.source): pytest.approx(r.budget) for r in rows} == expected


def test_leaves_give_whole_epochs_and_a_prefix(spark):
    docs = spark.createDataFrame(
        [(i, "five words stand right here", "en", "big" if i % 10 else "small", "kept") for i in range(2000)]
        + [(None, None, None, None, "kept"), (5000, "", "en", "big", "kept"), (5001, "w " * 50_000, "fr", "long", "kept")],
        "doc_id bigint, text string, lang string, source string, epochs string",
    )
    one = F.lit("all")
    rows = with_epochs(docs, 0.05, weights={}, domain=one).where("text LIKE 'five%'").groupBy("source").agg(F.sum("epochs")).collect()
    drawn = dict(rows)
    # 60,000 tokens in all; the French text does not fit its half, the English half is split evenly.
    assert abs(drawn["small"] - drawn["big"]) <= 2 and abs(drawn["small"] * 5 * 4 - 0.05 * 60_000) < 100
    first = with_epochs(docs, 0.05, weights={}, domain=one).orderBy("doc_id", "text").collect()
    assert first == with_epochs(docs.repartition(7), 0.05, weights={}, domain=one).orderBy("doc_id", "text").collect()
    full = mix(docs, 1.0, max_epochs=1)
    assert full.columns == docs.columns and full.where("text LIKE 'five%'").count() == 2000
    assert mix(docs.limit(0)).count() == 0


def test_query_reaches_its_budget(spark, data_root):
    rows = source_mixture(spark, f"{data_root}/sf0.01").toPandas()
    assert len(rows) == 1000 and rows.epochs.between(0, 4).all() and (rows.epochs > 1).any() and (rows.epochs == 0).any()
