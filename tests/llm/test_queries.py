"""Results of the jobs over whole tables, recomputed in plain Python."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import xxhash

from cardflow.llm import queries
from tests.conftest import table_dir

from .test_periodic_runs import every_run
from .test_personal_data import PATTERNS, by_pattern
from .test_phrases import plain as plain_phrases

SPACE = "\x20\x09-\x0d"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_dir(request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def results(df, *columns):
    """Rows by their first column, which has to be unique."""
    assert df.columns[: len(columns)] == list(columns)
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def smallest_linked(n, linked):
    """Smallest place that can be reached from each of ``n`` places; ``linked`` gives the places next to one."""
    root = [None] * n
    for start in range(n):
        todo = [start] if root[start] is None else []
        while todo:
            at = todo.pop()
            if root[at] is None:
                root[at] = start
                todo += linked(at)
    return root


@pytest.mark.parametrize(("job", "altered", "column", "folds", "fold"), [("toxicity_scores", "labels", "toxic", 5, 0), ("quality_scores", "labels", "quality", 3, 1), ("languages", "documents", "lang", 4, 2)])
def test_held_out_labels_are_never_used(spark, scratch_dir, job, altered, column, folds, fold):
    folder = table_dir("sf0.001")
    for name in ("documents", "labels"):
        if name != altered:
            os.symlink(f"{folder}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    rows = pq.read_table(f"{folder}/{altered}.parquet")
    held_out = [crc32(str(i).encode()) % folds == fold for i in rows["doc_id"].to_pylist()]
    other = pc.subtract(1, rows[column]) if altered == "labels" else pa.array(["xx"] * len(rows))
    changed = pc.if_else(pa.array(held_out), other.cast(rows[column].type), rows[column])
    pq.write_table(rows.set_column(rows.column_names.index(column), column, changed), f"{scratch_dir}/{altered}.parquet")

    got = getattr(queries, job)(spark, folder)
    score = got.columns.index("score") - 1
    got, again = results(got, "doc_id", "held_out"), results(getattr(queries, job)(spark, scratch_dir))
    assert got == again
    assert got.keys() == {d["doc_id"] for d in table(folder, "documents")}
    for doc_id, row in got.items():
        assert row[0] == (crc32(str(doc_id).encode()) % folds == fold) and 0 <= row[score] <= 1
        assert job == "languages" or row[1:] == (row[score], int(row[score] >= 0.5))


def test_source_mix(spark, folder):
    docs = table(folder, "documents")
    size = {d["doc_id"]: len(re.findall(f"[^{SPACE}]+", d["text"] or "")) for d in docs}
    of = {d["doc_id"]: d["source"] for d in docs}
    total = Counter()
    for doc_id, n in size.items():
        total[of[doc_id]] += n
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:  # fill sources up until no share is above three times its source
        rest = sum(total.values()) - sum(3 * total[s] for s in full)
        share = {s: 3 * total[s] if s in full else rest * w / sum(weight[o] for o in weight if o not in full) for s, w in weight.items()}
        above = {s for s in share if share[s] > 3 * total[s]}
        if not above:
            break
        full |= above
    got, taken = results(queries.source_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken"), Counter()
    assert {i: r[0] for i, r in got.items()} == size
    for doc_id, (n, source_size, target, words) in got.items():
        assert source_size == total[of[doc_id]] and target == pytest.approx(share[of[doc_id]])
        assert words in (0, n, 2 * n, 3 * n)
        taken[of[doc_id]] += words
    for source, words in taken.items():
        shortest = sorted(n for i, n in size.items() if n and of[i] == source)[:3]
        assert words == pytest.approx(share[source], rel=0.01, abs=sum(shortest))


def test_vector_groups(spark, folder):
    rows = sorted(table(folder, "embeddings"), key=lambda r: r["vec_id"])
    width = max(len(r["embedding"] or ()) for r in rows)
    vectors = np.array([[np.nan if x is None else x for x in r["embedding"] or [np.nan] * width] for r in rows], np.float64)
    length = np.linalg.norm(vectors, axis=1)
    usable = np.isfinite(length) & (length > 0)
    unit = np.where(usable[:, None], vectors / np.where(usable, length, 1)[:, None], 0)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    root = smallest_linked(len(rows), lambda i: np.flatnonzero(links[i]).tolist())
    ids = [r["vec_id"] for r in rows]
    want = {ids[i]: (int(links[i].sum()), ids[root[i]], root[i] == i) for i in range(len(ids))}
    assert results(queries.vector_groups(spark, folder), "vec_id", "n_links", "component_id", "kept") == want


def test_benchmark_contamination(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items = defaultdict(set)
    for item in table(folder, "benchmark"):
        w = words(item["text"])
        for i in range(max(1, len(w) - 12) if w else 0):
            items[tuple(w[i : i + 13])].add(str(item["item_id"]))
    want = {}
    for d in table(folder, "documents"):
        w, hit, found = words(d["text"]), set(), set()
        for n in {len(k) for k in items}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in items:
                    hit.update(range(i, i + n))
                    found |= items[tuple(w[i : i + n])]
        want[d["doc_id"]] = (len(w), len(hit), len(found), digest(",".join(sorted(found))), 0 < len(hit) >= len(w) / 20)
    assert any(w[4] for w in want.values())
    assert results(queries.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_simhash_groups(spark, folder):
    docs = sorted(table(folder, "documents"), key=lambda d: d["doc_id"])
    prints = []
    for d in docs:
        w = re.findall(f"[^{SPACE}]+", lower(d["text"]))
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2) if w else 0)]
        h = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        prints.append(sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h)))
    places = np.array(prints, np.uint64)
    root = smallest_linked(len(docs), lambda i: np.flatnonzero(np.bitwise_count(places ^ places[i]) <= 3).tolist())
    want = {d["doc_id"]: (f"{p:016x}", docs[r]["doc_id"]) for d, p, r in zip(docs, prints, root)}
    assert results(queries.simhash_groups(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_unique_lines(spark, folder):
    docs = [(d["doc_id"], (d["text"] or "").split("\n")) for d in table(folder, "documents")]
    first = {}

    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    for doc_id, lines in docs:
        for line in lines:
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    want = {}
    for doc_id, lines in docs:
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        want[doc_id] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert results(queries.unique_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def test_shard_assignment(spark, folder):
    docs = {d["doc_id"]: d["text"] for d in table(folder, "documents")}
    got = results(queries.shard_assignment(spark, folder), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert got.keys() == docs.keys()
    slots, filled = defaultdict(list), Counter()
    for doc_id, (size, checksum, law, shard, slot, grown) in got.items():
        text = docs[doc_id]
        assert (size, law, grown) == (len((text or "").encode()) + 16, "bytes", None)
        assert checksum == (None if text is None else crc32(text.encode()))
        slots[shard].append(slot)
        filled[shard] += size
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A shard is fuller than the even share only by what its largest document or group of copies brings.
    groups = Counter()
    for doc_id, row in got.items():
        groups[docs[doc_id]] += row[0]
    assert max(filled.values()) <= sum(filled.values()) / 40 + max(groups.values())


def test_personal_data(spark, folder):
    got = results(queries.personal_data(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    docs = table(folder, "documents")
    assert len(got) == len(docs)
    for d in docs:
        base = by_pattern(d["text"] or "")
        listed = [f"{k}:{s}:{e}" for k, s, e in base]
        *counts, base_digest, spans = got[d["doc_id"]]
        assert counts == [sum(k == kind for k, *_ in base) for kind in PATTERNS]
        assert base_digest == digest(",".join(listed)) and spans.split(",")[: len(listed)] == (listed or [])


def test_common_phrases(spark, folder):
    found = queries.common_phrases(spark, folder)
    assert found.columns[:8] == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r)[:8] for r in found.collect()) == plain_phrases([(d["text"], d["lang"]) for d in table(folder, "documents")])


def test_repeated_stretches(spark, folder):
    """Whole texts of up to 1,500 words, some with made-up repetitions, since the search by every period is slow."""
    texts = {}
    for d in table(folder, "documents"):
        w = re.findall(f"[^{SPACE}]+", d["text"] or "")
        if len(w) <= 1500:
            texts[d["doc_id"]] = w + w[:9] * 5 + w[5:25] * 4 if d["doc_id"] % 3 == 0 else w
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    want = {}
    for doc_id, w in texts.items():
        runs = every_run(w)
        start, length, period = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(x for i, x in enumerate(w) if i not in dropped)
        want[doc_id] = (len(runs), start, length, period, 1000 * length // period if runs else None, digest(listed), digest(kept))
    columns = ("doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")
    assert results(queries.repeated_stretches(df), *columns) == want
