"""The filter audit against applying the filters one after the other in every order."""

from __future__ import annotations

import re
from itertools import permutations

from panelcraft.llm import filter_audit

SCHEMA = "doc_id bigint, text string, lang string, good string"


def made_up_documents() -> list[tuple]:
    words = " ".join(f"word{i}" for i in range(120))
    texts = [words, words, "few words", None, "", "few words", words.upper(), words + " #tag", "same " * 150, "SAME & " * 150, words + " end"]
    rows = [(i, t, ["en", "de", None][i % 3], "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, words, "en", "x")]


def test_every_step_equals_filtering_in_that_order(spark):
    rows, good, toxic = made_up_documents(), {1, 3, 5, 6}, {0, 5, 8}
    first: dict[str, int] = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts: dict[str, list] = {}
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search("[#$%&*|]", text)), i is not None and first[text] < i]
        parts.setdefault(lang or "", []).append(({f for f, failed in zip("ABCDE", fails) if failed}, i in good, i in toxic))
    expected = {}
    for part, docs in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(9)] + [(1, 0, 0)], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert found == expected
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_the_fit_weighs_each_set_by_its_share_of_the_orders():
    for i, row in enumerate(filter_audit.shapley_weights(5)):
        for s, weight in list(enumerate(row))[1:]:  # no filter removes nothing
            orders = [o for o in permutations(range(5)) if s in (sum(1 << f for f in o[: o.index(i)]), sum(1 << f for f in o[: o.index(i) + 1]))]
            assert 120 * weight == (len(orders) if s >> i & 1 else -len(orders))
