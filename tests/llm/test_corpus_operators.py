"""The corpus operators against brute force, exact round trips and held-out accuracy on small rows."""

from __future__ import annotations

import hashlib
import random
import textwrap
import weakref
from collections import Counter
from email.parser import BytesParser

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import archives, decontamination, fingerprints, language, likelihood, mixing, shingles, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, leaks string, size int"


def words(rng, n):
    return " ".join("".join(rng.choice(("ba", "de", "fi", "go", "ku", "la")) for _ in range(rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, a shared passage, nulls, empty texts, repeated rows and ids."""
    rng = random.Random(3)
    base = [words(rng, 80) for _ in range(12)]
    passage = words(rng, 60)
    texts = [*base, base[0], base[0], base[1] + " one more", base[2].upper(), base[3] + " " + passage, passage + "\n" + base[4][:300],
             None, "", "  \n ", "one", "one", "ÄÖ é 中文 " * 40, "a" * 1000]
    found = [(k, t, "en", f"s{k % 3}" if k % 5 else None, "x", k) for k, t in enumerate(texts)]
    return [*found, found[5], (None, base[6], None, None, None, None), (7, "another text under a used id", None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicate_groups_equal_brute_force(docs, rows):
    sets = []
    for row in rows:
        w = (row[1] or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and 100 * len(s & t) >= 75 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for g, row in zip(group, rows):
        if row[0] is not None:
            least[g] = min(least.get(g, row[0]), row[0])
    want = Counter((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, shingles.near_duplicate_groups(docs).collect())) == want


def test_edited_copies_are_grouped_whatever_their_white_space(spark):
    """Made-up copies of one text with one to nine words replaced: some are too far from all others."""
    rng = random.Random(8)
    base = words(rng, 120).split()
    texts = []
    for k in range(90):
        copy = list(base)
        for at in rng.sample(range(120), k % 9 + 1):
            copy[at] = rng.choice(("new", "other", "changed"))
        texts.append(("  " if k % 2 else "\n").join(copy))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    group = list(range(90))
    for a, s in enumerate(sets):
        for b, t in enumerate(sets[:a]):
            if 100 * len(s & t) >= 75 * len(s | t) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 90
    found = shingles.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_repeated_passages_equal_brute_force(docs, rows):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for row, t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((gone[1:] > gone[:-1]).sum() + gone[0])
        rest = bytes(b for b, g in zip(t, gone) if not g)
        want[row[0], len(t), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()] += 1
    found = suffixes.remove_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert Counter(map(tuple, found.collect())) == want


def test_a_task_needs_one_python_worker(spark, docs, capsys):
    """Python steps in a row each keep a worker, with its memory, for every task that an executor runs; made-up items."""
    items = spark.createDataFrame([(k, words(random.Random(k), 40)[:n]) for k, n in enumerate((12, 20, 30, 80))], "item_id long, text string")
    for found in (suffixes.remove_passages(docs), decontamination.find_leaks(docs, items)):
        found.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1


def test_cover_has_every_difference():
    assert {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER} == set(range(suffixes.PERIOD))


def test_mix_meets_targets(docs):
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0) for r in found)
    total = sum(r["size"] for r in found)
    per_source = {(r["source_size"], r["target"]) for r in found}
    assert sum(t for _, t in per_source) == pytest.approx(total)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=str)


def test_chosen_counts_fill_the_budget():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = np.unique(rng.integers(1, 60, 8))
        counts = rng.integers(0, 5, len(lengths))
        sums = {0}
        for size, n in zip(lengths, counts):
            sums = {s + k * int(size) for s in sums for k in range(n + 1)}
        budget = int(rng.integers(0, max(sums) + 10))
        taken = mixing.choose_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_leaks_are_found_with_their_edits(spark, docs):
    rng = random.Random(9)
    item = words(rng, 30)
    edited = item[:50] + "xy" + item[52:]
    held = spark.createDataFrame([(1, f"Before. {item.upper()} after"), (2, f"{words(rng, 50)}, {edited}!"), (3, words(rng, 90)), (4, None)], "doc_id long, text string")
    found = decontamination.find_leaks(held, spark.createDataFrame([(70, item), (71, None), (72, "ab")], "item_id long, text string")).collect()
    leaks = {r["doc_id"]: [(x["item_id"], x["edits"]) for x in r["leaks"]] for r in found}
    assert leaks == {1: [(70, 0)], 2: [(70, 2)], 3: [], 4: []}
    first = next(r for r in found if r["doc_id"] == 1)
    assert first["text"][first["leaks"][0]["start"]:first["leaks"][0]["end"]] == item.upper()


def test_every_copy_of_an_item_is_found():
    """Made-up texts: copies one after the other, some without their first characters."""
    item = words(random.Random(10), 60)[:200].strip()
    for lead in range(0, 42, 2):
        before = "x" * lead + " " if lead else ""
        text = f"{before}{item} {item} {item[2:]}"
        codes = decontamination.index([70], [item])
        table = np.ones(1 << decontamination.TABLE_BITS, bool)
        data = np.frombuffer(text.encode(), np.uint8)
        leaks = decontamination.search(codes, table, data, np.array([0, len(data)]))[0]
        starts = [len(before), len(before) + len(item) + 1, len(before) + 2 * len(item) + 2]
        assert [x["start"] for x in leaks[:2]] == starts[:2] and [x["edits"] for x in leaks] == [0, 0, 2]


def test_leaks_equal_brute_force(spark):
    """Made-up items of 8 to 120 characters, and texts with copies that have about a tenth of their characters edited."""
    rng = random.Random(14)
    items = [words(rng, 40)[:n].strip() for n in (8, 9, 12, 19, 20, 29, 30, 39, 40, 55, 80, 81, 120)]
    texts = []
    for k in range(156):
        copy = list(items[k % 13])
        for _ in range(len(copy) // 10 + rng.choice((-1, 0, 0, 1))):
            at = rng.randrange(len(copy))
            copy[at] = rng.choice(("", "x", copy[at] + "y"))
        texts.append(f"{words(rng, 5)} {''.join(copy)} {words(rng, 5)}")

    def edits(item, text):
        """The least number of edits that turn the item into some part of the text."""
        costs = [0] * (len(text) + 1)
        for i, char in enumerate(item):
            last, costs[0] = costs[0], i + 1
            for j, other in enumerate(text):
                last, costs[j + 1] = costs[j + 1], min(last + (char != other), costs[j] + 1, costs[j + 1] + 1)
        return min(costs)

    want = {(d, k) for d, t in enumerate(texts) for k, item in enumerate(items) if edits(item, t) <= len(item) // 10}
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert 80 < len(want) and {(r["doc_id"], x["item_id"]) for r in found for x in r["leaks"]} == want


def test_leaks_in_capitals_of_any_script():
    """Made-up sentences, in capitals where the item has none."""
    for item in ("Сколько кораблей стоит в гавани этим утром", "Πόσα πλοία είναι στο λιμάνι σήμερα το πρωί"):
        data = np.frombuffer(f"a {item.upper()} b".encode(), np.uint8)
        leaks = decontamination.search(decontamination.index([70], [item]), np.ones(1 << decontamination.TABLE_BITS, bool), data, np.array([0, len(data)]))[0]
        assert [(x["start"], x["end"]) for x in leaks] == [(2, 2 + len(item))]


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(4)
    texts = [f"{words(rng, 20)}. {'you zorkish thing' if k % 3 == 0 else words(rng, 3)}. {words(rng, 20)}." for k in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((scored[k]["toxicity"] >= 0.5) == (k % 3 == 0) for k in range(300))
    assert "zorkish" in scored[0]["toxic_sentences"][0]
    assert scored[900]["toxicity"] == scored[901]["toxicity"] == 0


def test_toxicity_is_learned_without_holding_the_features_of_all_words(monkeypatch):
    rng = random.Random(6)
    texts = pa.array([f"{words(rng, 100)} " * 800 for _ in range(8)], pa.string())
    read, seen, held = toxicity.read_sentences, [], []

    def watched(data, offsets):
        held.append(sum(ref() is not None for ref in seen))
        found = read(data, offsets)
        seen.append(weakref.ref(found.features))
        return found

    monkeypatch.setattr(toxicity, "read_sentences", watched)
    toxicity.fit(texts, np.arange(8) % 2, np.ones(8), steps=2)
    assert len(held) >= 8 and max(held) <= 1


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    sounds = {"one": ("ba", "de", "fi"), "two": ("ort", "ulm", "est")}
    rows = [(k, " ".join("".join(rng.choices(sounds[n], k=3)) for _ in range(rng.randint(3, 40))), n) for k in range(200) for n in [("one", "two")[k % 2]]]
    docs = spark.createDataFrame([*rows, (500, None, "one"), (501, "12 34", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(docs, language.train(docs)).collect()}
    assert sum(found[k]["language"] == n for k, _, n in rows) >= 198
    assert found[500]["language"] == found[501]["language"] == "und"


def test_fingerprints_keep_edit_distance(spark):
    rng = random.Random(6)
    text = words(rng, 200)
    near = text[:300] + text[310:]
    docs = spark.createDataFrame([(1, text), (2, text), (3, near), (4, words(rng, 200)), (5, None)], "doc_id long, text string")
    prints = {r["doc_id"]: r["print"] for r in fingerprints.fingerprint(docs, {"text": "print"}).collect()}
    assert prints[1] == prints[2]
    assert fingerprints.likeness(prints[1], prints[3]) > 0.75 > 0.4 > fingerprints.likeness(prints[1], prints[4])
    pairs = {(r["doc_id"], r["near_id"]) for r in fingerprints.near_duplicates(docs).collect()}
    assert pairs == {(2, 1), (3, 1)}


def test_near_copies_meet_wherever_they_agree(spark):
    """Made-up pairs: edits only in the first third, and lengths on either side of a power of two."""
    rng = random.Random(12)
    rows, pairs = [], []
    for k in range(0, 40, 2):
        text, other = words(rng, 300)[:1000], words(rng, 300)[:1030]
        early = "".join("#" if n < 330 and n % 20 == 5 else c for n, c in enumerate(text))
        rows += [(k, text), (k + 1, early), (100 + k, other), (101 + k, other[10:])]
        pairs += [(k + 1, k), (101 + k, 100 + k)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {r["doc_id"]: r["print"] for r in fingerprints.fingerprint(docs, {"text": "print"}).collect()}
    alike = {(a, b) for a, b in pairs if fingerprints.likeness(prints[a], prints[b]) >= 0.75}
    assert min(sum(a < 100 for a, _ in alike), sum(a > 100 for a, _ in alike)) >= 5
    assert {(r["doc_id"], r["near_id"]) for r in fingerprints.near_duplicates(docs).collect()} == alike


def test_near_copies_meet_in_a_crowd(spark):
    """Made-up texts with a long opening in common, and bands so short that near copies always share them with unlike texts."""
    rng = random.Random(13)
    opening = words(rng, 150)[:650]
    rows = [(0, opening + words(rng, 100)[:350])]
    for k in range(1, 31, 3):
        text = opening + words(rng, 100)[:350]
        rows += [(k, text), (k + 1, text[:-9] + "different"), (k + 2, text)]
    group = {k: k for k, _ in rows}
    found = fingerprints.near_duplicates(spark.createDataFrame([*rows, (None, opening)], "doc_id long, text string"), bands=8, digits=1, least=0.9).collect()
    for _ in rows:
        for r in found:
            group[r["doc_id"]] = group[r["near_id"]] = min(group[r["doc_id"]], group[r["near_id"]])
    assert all(group[k] == group[k + 1] == group[k + 2] for k in range(1, 31, 3))
    assert len({(r["doc_id"], r["near_id"]) for r in found}) == len(found)


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a", "<p>é</p>" * 50), (1, "http://b c", "<p>é</p>" * 50), (2, None, None), (4, "http://d", ""), (5, "http://e", "x")]
    pages = archives.resolve_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    folder = f"file://{tmp_path}/archives"
    archives.write_archives(pages, folder, file_bytes=100).write.parquet(f"{folder}/index")
    found = {r["page_id"]: r for r in archives.read_archives(spark.read.parquet(f"{folder}/index"), folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert found[1]["html"] == rows[1][2] and found[3]["payload_bytes"] == len(rows[0][2].encode())


def test_records_hold_http_responses():
    """A made-up page, its record taken apart by the standard's rules, without the module's own reader."""
    html = "<p>é</p>\r\n\r\nmore"
    digest = hashlib.sha1(html.encode()).hexdigest()
    page = {"page_id": 4, "url": "http://a", "html": html, "digest": digest, "payload_bytes": len(html.encode()), "refers_to": None}
    for refers_to, payload in ((None, html.encode()), (2, b"")):
        data = archives.record({**page, "refers_to": refers_to})
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = BytesParser().parsebytes(head.partition(b"\r\n")[2])
        block = rest[:int(fields["Content-Length"])]
        assert head.startswith(b"WARC/1.1\r\n") and rest[len(block):] == b"\r\n\r\n"
        assert fields["Content-Type"] == "application/http; msgtype=response"
        status, _, message = block.partition(b"\r\n")
        http_head, _, body = message.partition(b"\r\n\r\n")
        assert status == b"HTTP/1.1 200 OK" and body == payload
        assert int(BytesParser().parsebytes(http_head)["Content-Length"]) == len(html.encode())


def test_dictionary_learns_from_all_parts_of_pages(spark, tmp_path, monkeypatch):
    """Made-up pages that begin alike; the dictionary is trained on later parts too."""
    seen = []
    monkeypatch.setattr(archives, "train_dictionary", lambda records: seen.extend(records) or b"WARC/1.1")
    html = "<p>start</p>" + "a" * 30_000 + "b" * 30_000
    pages = archives.resolve_revisits(spark.createDataFrame([(k, "http://a", f"{html}{k}") for k in range(20)] + [(50, None, None)], "page_id long, url string, html string"))
    archives.write_archives(pages, f"file://{tmp_path}/archives")
    bodies = [r.split(b"\r\n\r\n", 2)[2].strip() for r in seen]
    assert sorted(map(len, bodies)) == [0] + [archives.SAMPLE_CHARS] * 20
    assert any(b"b" in b for b in bodies) and len(set(bodies)) > 2


def test_lattice_sums_over_all_cuts():
    pieces = likelihood.Pieces.__new__(likelihood.Pieces)
    names = [b"a", b"b", b"ab", b"aba", b"\n"]
    data, ends = np.frombuffer(b"".join(names), np.uint8), np.cumsum([len(n) for n in names])
    prints = likelihood.Fingerprints(data).of(ends - [len(n) for n in names], ends)
    order = np.argsort(prints)
    weights = dict(zip(names, (0.3, 0.2, 0.15, 0.05, 0.3)))
    pieces.longest = max(map(len, names))
    pieces.prints, pieces.logs = prints[order], np.log([weights[names[k]] for k in order])

    def total(text):
        return 1.0 if not text else sum(w * total(text[len(n):]) for n, w in weights.items() if text.startswith(n))

    texts = [b"abab", b"b", b"", b"aabaab"]
    lattice = likelihood.Lattice(pieces, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert np.exp(lattice.forward()[0]) == pytest.approx([total(t + b"\n") for t in texts])


def test_long_pieces_are_arcs(monkeypatch):
    """A made-up vocabulary with a piece of 24 bytes."""
    class Vocabulary:
        names = ["a", "достопримеча"]
        is_control = is_unknown = is_byte = staticmethod(lambda k: False)

        def __init__(self, model_file):
            pass

        def __len__(self):
            return len(self.names)

        def get_score(self, k):
            return -k

        def id_to_piece(self, k):
            return self.names[k]

    monkeypatch.setattr("sentencepiece.SentencePieceProcessor", Vocabulary)
    word = np.frombuffer("достопримеча\n".encode(), np.uint8)
    arcs = likelihood.Pieces("").arcs(word, np.array([0]), np.array([len(word)]))
    assert 24 in [size for places, _, size in arcs if len(places)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shingles.near_duplicate_groups(docs).count() == 0
    assert suffixes.remove_passages(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert language.identify(docs, language.train(docs)).count() == 0
    assert toxicity.score(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
