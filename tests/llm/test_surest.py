"""The documents that classifiers are surest of, against a full sort."""

import numpy as np

from starmart.llm import cotraining


def test_surest_of_all_documents(spark):
    """Made-up texts; a third of the rows are copies of one text."""
    rows = [(i, "x" * (i % 97) + " Y1" * (i % 31), "s", None) for i in range(600)] + [(1000 + i, "x x x", "s", None) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, text string, source string, lang string").selectExpr("*", "xxhash64(text, source, lang) AS content")
    draw = np.random.default_rng(1)
    models = [cotraining.Logistic(), cotraining.Logistic()]
    for model, width in zip(models, (520, 81)):
        model.w = draw.normal(size=width + 1) * 20
    passed, most = {"5", "17"}, 12
    table = {r.id: r for r in df.collect()}
    taken = {table["40"].content}
    got = {(r.view, r.good, r.content) for r in cotraining.surest_documents(df.repartition(5), models, passed, taken, most).collect()}
    want = set()
    for view, model in enumerate(models):
        fresh = {r.content: r for i, r in table.items() if i not in passed and r.content not in taken}
        values = np.stack([cotraining.text_view(r.text) if view == 0 else cotraining.meta_view(r.source, r.lang, len(r.text)) for r in fresh.values()])
        for good in (0, 1):
            sure = dict(zip(fresh, model.margin(values) * (1 if good else -1)))
            best = sorted((-s, c) for c, s in sure.items() if s > np.log(19))[:most]
            want |= {(view, good, c) for _, c in best}
    assert got == want and len(got) > most
