import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import decontaminate, near_duplicates, quality
from tests.llm.helpers import doc, documents, prose


def edited(text, *places):
    words = text.split()
    for at in places:
        words[at] = "changed"
    return " ".join(words)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, size=5):
    found = words(text)
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_contaminations_equal_exact_containment(spark):
    items = [(i, prose(n, 100 + i)) for i, n in enumerate((3, 5, 12, 20, 33, 60, 150))]
    rows = [doc(i, prose(400, i) + " " + text.upper() + ", " + prose(900, 50 + i)) for i, text in items]
    rows += [
        doc(20, prose(30, 7) + " " + " ".join(items[5][1].split()[:50])),  # most of an item
        doc(21, " ".join(items[5][1].split()[:20])),  # a third of it
        doc(22, "".join(t for _, t in items[3:4])),
        doc(23, None),
        doc(24, ""),
        doc(25, "?!"),
        doc(26, "What is the Capital of France?"),
        rows[2],
    ]
    docs = documents(spark, rows)
    items += [(93, "capital of France"), (94, "france")]
    tests = spark.createDataFrame([*items, (90, None), (91, ""), (92, items[2][1])], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, round(r.containment, 9)) for r in decontaminate.contaminations(docs, tests).collect())
    wanted = []
    for d in rows:
        for item, text in [*items, (92, items[2][1])]:
            share = len(shingles(text) & shingles(d[1], min(5, len(words(text))))) / len(shingles(text))
            if share >= 0.8:
                wanted.append((d[0], item, round(share, 9)))
    assert found == sorted(wanted)
    in_blocks = decontaminate.contaminations(docs, tests, block=2)
    assert sorted((r.doc_id, r.item_id, round(r.containment, 9)) for r in in_blocks.collect()) == found
    clean = decontaminate.without_contaminated(docs, tests)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted({d[0] for d in rows} - {f[0] for f in found})
    assert decontaminate.contaminations(docs.limit(0), tests).count() == 0
    assert decontaminate.without_contaminated(docs, tests.limit(0)).count() == len(rows)
    nameless = spark.createDataFrame([(None, items[3][1])], "item_id long, text string")
    quoting = {f[0] for f in found if f[1] == items[3][0]}
    assert {tuple(r)[:2] for r in decontaminate.contaminations(docs, nameless).collect()} == {(d, None) for d in quoting}
    assert not quoting & {r.doc_id for r in decontaminate.without_contaminated(docs, nameless).collect()}


def test_near_duplicates_form_groups(spark):
    base, other = prose(200, 1), prose(180, 2)
    rows = [
        doc(5, base),
        doc(3, edited(base, 10)),
        doc(9, edited(base, 10, 190)),
        doc(7, base),
        doc(1, prose(150, 3)),
        doc(2, other),
        doc(8, " ".join(other.split()[:90]) + " " + prose(90, 4)),  # shares half
        doc(10, None),
        doc(11, ""),
        doc(12, "Two words"),
        doc(13, "two, WORDS"),
        doc(14, "???"),
        doc(5, base),
    ]
    docs = documents(spark, rows)
    groups = {r.doc_id: (r.group_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: g for i, (g, _) in groups.items()} == {
        3: 3, 5: 3, 7: 3, 9: 3, 1: 1, 2: 2, 8: 8, 10: 10, 11: 10, 12: 12, 13: 12, 14: 14,
    }
    assert sorted(i for i, (_, kept) in groups.items() if kept) == [1, 2, 3, 8, 10, 12, 14]
    clashing = docs.withColumnsRenamed({"lang": "node", "source": "component"})
    kept = near_duplicates.without_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 8, 10, 12, 14]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_family_of_edited_copies_stays_together(spark):
    base = prose(300, 5)
    rows = [doc(i, edited(base, i % 290)) for i in range(400)] + [doc(1000 + i, prose(300, 10 + i)) for i in range(50)]
    groups = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.group_id for r in groups if r.doc_id < 400} == {0}
    assert all(r.kept for r in groups if r.doc_id >= 1000)


def test_rare_shingles_keep_their_weight_in_a_large_corpus(spark):
    """Two texts of a common template and 21 own words each are 0.796 similar, however many other shingles there are."""
    rng = np.random.default_rng(5)
    words = lambda n: " ".join(map(str, rng.integers(10**8, 10**9, n)))
    template = words(304)
    rows = [doc(i, f"{template} {words(21)}") for i in range(2)]
    rows += [doc(i, (template + " " if i % 2 else "") + words(1000)) for i in range(2, 2002)]
    groups = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(groups) == len(rows) and all(r.kept for r in groups)


def test_quality_on_labels_never_learned_from(spark):
    # made-up junk: every word carries symbols
    rows = [doc(i, prose(60, i) if i % 3 else " ".join(w + "##$" for w in prose(60, i).split())) for i in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    network = quality.train(docs, labels)
    scored = quality.quality_scores(docs, network).withColumn("held_out", quality.held_out()).collect()
    unseen = [r for r in scored if r.held_out]
    assert 100 < len(unseen) < 200
    assert sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in unseen) >= 0.97 * len(unseen)
    odd = documents(spark, [doc(1, None), doc(2, ""), doc(None, prose(20_000, 1)), doc(4, "é" * 3000)])
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(odd, network).collect())
    kept = quality.good_documents(docs, network)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score >= 0.7 for r in scored)
    assert quality.quality_scores(docs.limit(0), network).count() == 0


def test_score_depends_on_the_text_alone(spark):
    network = quality.Network(3)
    texts = [prose(n, n) for n in (1, 40, 700, 90)]
    together = quality.quality_scores(documents(spark, [doc(i, t) for i, t in enumerate(texts)]).coalesce(1), network)
    alone = [quality.quality_scores(documents(spark, [doc(0, t)]), network).first().score for t in texts]
    assert [r.score for r in together.orderBy("doc_id").collect()] == pytest.approx(alone, abs=1e-6)


def groups_of_all_pairs(texts, threshold):
    """The group of each text when every pair is compared by TF-IDF weighted Jaccard similarity."""
    seen = Counter(s for text in texts for s in text)
    weight = {s: 1 + math.log(len(texts) / n) / math.log(len(texts)) for s, n in seen.items()}
    group = list(range(len(texts)))
    for i, text in enumerate(texts):
        for j in range(i):
            both, all_ = (sum(map(weight.get, part)) for part in (text & texts[j], text | texts[j]))
            if both >= threshold * all_ and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_loose_family_is_grouped_as_by_all_pairs(spark):
    """Many of these texts share a band without being similar, and no single text is similar to all."""
    rng = random.Random(4)
    base = prose(200, 6)
    rows = [doc(i, edited(base, *rng.sample(range(200), rng.randint(1, 6)))) for i in range(250)]
    texts = [shingles(r[1]) for r in rows]
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()}
    certain, possible = groups_of_all_pairs(texts, 0.81), groups_of_all_pairs(texts, 0.79)
    assert 2 < len(set(certain)) < 200
    assert all(found[i] == found[g] for i, g in enumerate(certain))
    assert all(possible[i] == possible[g] for i, g in found.items())
