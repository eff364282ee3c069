import random
import re

from cardflow.llm.decontamination import cut_passages, drop_contaminated, measure_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, width=13):
    """Every window of every item compared at every place of the text."""
    w, hit, found = split(text), set(), set()
    for item_id, item in items:
        b = split(item)
        n = min(width, len(b))
        windows = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if n and tuple(w[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_matches_comparison_of_every_window(spark, documents):
    rng = random.Random(1)
    vocabulary = ["a", "b", "É", "né", "x1", "Foo", "42"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([30, 13, 14, 12, 7, 6, 3, 40])] + [(90, None), (91, "..."), (92, "rare"), (93, "two words")]
    rows = [(i, say(rng.randrange(0, 60))) for i in range(60)]
    for i in range(60, 90):
        item = items[rng.randrange(8)][1].split()
        a = rng.randrange(len(item))
        rows.append((i, say(rng.randrange(20)) + ", " + "; ".join(item[a:]) + ".\n" + say(rng.randrange(20))))
    rows += [(90, None), (91, ""), (92, "—! ?"), (93, "RARE"), (94, "word " * 5000 + "two-words"), (0, rows[0][1]), (None, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in measure_contamination(documents(rows), benchmark).collect())
    assert got == sorted((d or -1, *by_hand(t, items)) for d, t in rows)


def test_removes_documents_or_passages(spark, documents):
    passage = " ".join(f"word{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(1, f"Before! {passage.upper()}, after."), (2, passage[:60]), (3, "clean " * 500 + passage), (4, None), (4, None)]
    docs = documents(rows).selectExpr("*", "'own' positions", "doc_id h_id")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]
    cut = cut_passages(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == dict(rows) | {1: "Before, after."}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert measure_contamination(documents([]), benchmark).count() == 0
    assert [tuple(r) for r in measure_contamination(documents([(1, "a b")]), benchmark).collect()] == [(1, 2, 0, [], False)]
    assert drop_contaminated(documents([(1, "a b")]), benchmark).count() == 1
