"""Corpus operators against plain versions of the same rules, on small made-up texts."""

import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import similar
from shelfwise.llm.components import connected_components
from shelfwise.llm.decontamination import benchmark_leaks, without_leaks
from shelfwise.llm.fuzzy_lines import _SKETCH_RADIUS, drop_repeated_lines, repeated_lines, signatures
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import keep_one_of_each_group, near_duplicates
from shelfwise.llm.quality_rules import apply_quality_rules, passes
from shelfwise.llm.sharding import shuffled_shards
from shelfwise.llm.substrings import cut_repeated_passages
from shelfwise.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, Shard string, k1 string"


def made_up(n: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE, OTHER = made_up(120, 1), made_up(90, 2)
ROWS = [
    (1, BASE, "a"), (2, BASE, "a"), (3, edited(BASE, 60), "a"), (4, edited(BASE, 20, 60, 90), "b"),
    (5, OTHER, "b"), (6, made_up(40, 3) + " " + " ".join(OTHER.split()[10:60]), "b"), (7, "", None), (8, None, None),
    (9, "Three short words", "c"), (10, "three SHORT words", "c"), (None, made_up(70, 4), "c"), (11, "ta " * 90, "c"),
    (12, made_up(3000, 5), "a"), (12, made_up(3000, 5), "a"), (13, "  tabs\tand\x0bfeeds\n\n", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # the last two columns carry names that the operators use themselves
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


def test_near_duplicates_equal_all_pairs(docs, nothing):
    sets = [shingles(t) for _, t, _ in ROWS]
    root = list(range(len(ROWS)))
    for _ in ROWS:  # spread the smallest label until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    members = defaultdict(list)
    for i, r in enumerate(root):
        members[r].append(ROWS[i][0])
    expected = Counter((ROWS[i][0], len(sets[i]), min((m for m in members[r] if m is not None), default=None))
                       for i, r in enumerate(root))
    found = near_duplicates(docs).select("id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    assert near_duplicates(nothing).count() == 0


def test_later_comparisons_store_the_sets_of_a_few_buckets_at_a_time(spark, monkeypatch):
    # every third item is alike, and all items share all eight buckets
    sets = spark.createDataFrame([(i, [100 * (i % 3) + j for j in range(20)]) for i in range(21)], "node long, shingles array<int>")
    keys = spark.range(8).toDF("key").crossJoin(sets.select("node"))
    stored, durable = [], similar.durable

    def counted(rows):
        rows = durable(rows)
        if {"key", "shingles"} <= set(rows.columns):
            stored.append(rows.count())
        return rows

    monkeypatch.setattr(similar, "durable", counted)
    monkeypatch.setattr(similar, "_LEAST_ROWS", 40, raising=False)
    groups = similar.similar_groups(keys, lambda wanted: sets.join(wanted, "node", "left_semi"), 75)
    assert {tuple(r) for r in groups.collect()} == {(i, i % 3) for i in range(21)}
    assert 0 < max(stored) <= 8 * 21 / 2


def test_one_document_of_each_group_stays(docs):
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 5, 6, 7, 8, 9, 11, 12, 13]


def without_repeated_windows(rows):
    """What is left of each (id, text), counting every window of 35 words."""
    texts = [words(t) for _, t in rows]
    windows = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for (doc_id, _), w in zip(rows, texts):
        cut = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(w), len(cut), " ".join(x for j, x in enumerate(w) if j not in cut)] += 1
    return expected


def test_repeated_passages_equal_a_full_count(docs, nothing):
    assert Counter(map(tuple, cut_repeated_passages(docs).collect())) == without_repeated_windows([r[:2] for r in ROWS])
    assert cut_repeated_passages(nothing).count() == 0


def test_passages_that_part_and_meet_again_equal_a_full_count(spark):
    """Made-up texts from a few blocks: paths branch, merge, follow themselves and end with a text."""
    rng = random.Random(12)
    blocks = [made_up(n, 200 + n) for n in (8, 17, 18, 20, 34, 35, 36, 50, 90, 400)] + ["ta " * 45, "ta te " * 25]
    rows = []
    for i in range(120):
        parts = [rng.choice(blocks) if rng.random() < 0.6 else made_up(rng.randint(1, 60), 1000 + 9 * i + j) for j in range(rng.randint(1, 8))]
        whole = " ".join(parts).split()
        rows.append((i, " ".join(whole[rng.randint(0, 20):len(whole) - rng.randint(0, 20)])))
    rows += [(500, blocks[-3] * 2), (501, f"{blocks[-3]} {blocks[-3]} {blocks[-3]}"), rows[3], (502, rows[4][1])]
    expected = without_repeated_windows(rows)
    assert sum(n > cut > 0 for _, n, cut, _ in expected) > 60
    assert Counter(map(tuple, cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected


def test_shards_are_equal_and_whole(docs, nothing):
    shards = shuffled_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in shards:
        slots[r["shard"]].append(r.slot)
    assert Counter((r.doc_id, r.text) for r in shards) == Counter((i, t) for i, t, _ in ROWS)
    assert sorted(map(len, slots.values())) == [3, 4, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffled_shards(nothing, 4).count() == 0


def test_copies_of_one_row_are_spread_over_all_slots(spark):
    docs = spark.range(2400).selectExpr("if(id between 1000 and 1399, -1, id) as doc_id", "'made up' as text").coalesce(1)
    slots = [r.slot for r in shuffled_shards(docs, 16).where("doc_id = -1").select("slot").collect()]
    assert len(slots) == 400 and all(40 < sum(low <= s < low + 30 for s in slots) < 120 for low in range(0, 150, 30))


def test_sources_reach_their_targets(spark, nothing):
    docs = spark.createDataFrame([(i, made_up(20 + i % 7, i), None if i % 10 == 0 else "abc"[i % 3]) for i in range(600)],
                                 "doc_id long, text string, source string")
    weight = F.when(F.col("rank") == 1, 5).otherwise(1)
    mixed = mix_sources(docs, weight).collect()
    assert len(mixed) == 600 and mixed == mix_sources(docs, weight).collect()
    sizes = sum(r["size"] for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sizes)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert target <= 2 * own[0].source_size and own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 30
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)
    assert mix_sources(nothing, weight).count() == 0


def test_targets_equal_sharing_the_excess_step_by_step(spark):
    # made-up sources, some so small that they fill up at different steps
    counts = {"a": 3, "b": 90, "c": 11, "d": 300, "e": 1, None: 25}
    rows = [(100 * i + j, "word " * 4, source) for i, (source, n) in enumerate(counts.items()) for j in range(n)]
    weights = dict(zip(counts, (5, 2, 1, 5, 2, 1)))
    sizes = {source: 4 * n for source, n in counts.items()}
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(w for x, w in weights.items() if x not in targets) for s in sizes if s not in targets}
        full = [s for s in share if share[s] > 2 * sizes[s]]
        if not full:
            targets |= share
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    place = F.pmod(F.col("rank") - 1, F.lit(3))
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                        F.when(place == 0, 5).when(place == 1, 2).otherwise(1)).collect()
    assert len({t == 2 * sizes[s] for s, t in targets.items()}) == 2
    assert {r.source: r.target for r in mixed} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in mixed if r.source == source) - target) <= 4


def test_quality_rules(spark, docs, nothing):
    prose = "\n".join(f"{made_up(12, i)}." for i in range(8))
    menu = "\n".join(f"Home | About us | News | Contact {i} |" for i in range(12))
    odd = spark.createDataFrame([(1, prose), (2, menu), (3, prose + "\nAll rights reserved."), (4, "so it is. " * 40)],
                                "doc_id long, text string")
    found = {r.id: r for r in apply_quality_rules(odd).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert found[3].clean_text == prose and found[2].n_symbols == 48 and found[4].n_repeat_words == 120
    assert apply_quality_rules(docs).count() == len(ROWS) and apply_quality_rules(nothing).count() == 0


def test_quality_measures_equal_plain_counts(spark):
    # made-up texts with few words, so that lines and windows repeat, and with odd blanks and symbols
    rng = random.Random(21)
    line = lambda: rng.choice([" ", "\t", "\u00a0 ", "  "]).join(rng.choice("so it is # été $5 <b> 𝒳y | \u2003 &".split(" ")) for _ in range(rng.randint(0, 6)))
    texts = [None, "", "\n \n\t\n"] + [rng.choice(["\n", "\r\n"]).join(line() for _ in range(rng.randint(1, 40))) for _ in range(80)]
    texts += [made_up(200, i, 30 + 10 * i) for i in range(12)]
    expected = {}
    for i, text in enumerate(texts):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
                       len(w) < 50 or 100 * len(again) > 50 * len(w))
    found = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r.id: tuple(r[m] for m in measures) for r in found.collect()} == expected
    assert {e[-1] for e in expected.values()} == {True, False}


def test_boilerplate_is_more_than_one_common_word(spark):
    # made-up lines in four languages
    stay = ["She baked cookies for the whole street.", "Die Kinder essen gern Kekse und Cookies.", "Il a tous les droits."]
    go = ["This site uses cookies.", "© 2020 ACME. Alle Rechte vorbehalten.", "Tous droits réservés.", "Lea nuestra POLÍTICA DE PRIVACIDAD."]
    lines = spark.createDataFrame([(x,) for x in stay + go], "line string")
    assert [r.line for r in lines.where(passes(F.col("line"))).collect()] == stay


def test_leaks_are_found_and_cut(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(OTHER.split()[20:50]).upper()), (2, made_up(30, 77)), (3, None), (4, ""),
                                   (5, edited(" ".join(BASE.split()[5:45]), 2))], "item_id long, text string")
    found = {(r.id, r.item_id): r.first_word for r in benchmark_leaks(docs, items).collect()}
    assert found == {(5, 1): 20, (6, 1): 50, (1, 5): 5, (2, 5): 5, (3, 5): 5}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {i for i, _, _ in ROWS} - {1, 2, 3, 5, 6}
    assert benchmark_leaks(nothing, items).count() == 0 and benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_longer_texts(spark):
    # made-up items and texts
    items = spark.createDataFrame([(1, "blue whale"), (2, "Paris"), (3, "one two three four"), (4, "whale blue")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "we saw a Blue Whale near the coast and a blue whale again"), (2, "in paris"), (3, "zero one two three four"),
                                  (4, "one two three and four more"), (5, "blue whale")], "doc_id long, text string")
    found = {(r.id, r.item_id, r.first_word, r.similarity) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1, 3, 1.0), (2, 2, 1, 1.0), (3, 3, 1, 1.0), (5, 1, 0, 1.0)}


def test_leaks_between_aligned_windows_are_found(spark):
    # a made-up item with two words put in: only the window that lines up with neither half is over the threshold
    item = [f"w{i}" + "x" * 40 * (i in (5, 24)) for i in range(30)]
    text = [f"a{i}" for i in range(10)] + item[:15] + ["new", "words"] + item[15:] + [f"b{i}" for i in range(10)]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.first_word, round(r.similarity, 3)) for r in found] == [(11, 0.762)]


def test_leaks_equal_a_comparison_of_all_windows(spark):
    # made-up items, hidden with up to two changed words
    rng = random.Random(31)
    items = [made_up(rng.randint(15, 50), 700 + i) for i in range(12)]
    texts = []
    for i in range(90):
        item = rng.choice(items)
        changed = edited(item, *rng.sample(range(len(item.split())), rng.randint(0, 2)))
        texts.append(f"{made_up(rng.randint(0, 40), 800 + i)} {changed} {made_up(rng.randint(0, 40), 900 + i)}")

    def alike(a, b):
        letters = lambda runs: sum(len("".join(run)) for run in runs)
        return letters(a & b) / letters(a | b)

    expected = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items)
                if any(alike(shingles(" ".join(text.split()[k:k + len(item.split())])), shingles(item)) >= 0.75
                       for k in range(len(text.split()) - len(item.split()) + 1))}
    assert 30 < len(expected) < 85
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.id, r.item_id) for r in found.collect()} == expected


def test_fuzzy_lines_keep_the_first_of_each_group(spark, nothing):
    line, other = made_up(60, 8), made_up(40, 9)
    docs = spark.createDataFrame([
        (1, f"{line}\nonly here\n{other}"), (2, f"{edited(line, 20)}\n\nMenu"), (3, f"menu\n{line.upper()}\n{made_up(40, 10)}"),
        (4, None), (5, "")], "doc_id long, text string")
    found = {tuple(r) for r in repeated_lines(docs).select("id", "line_no", "kept_id", "kept_line_no").collect()}
    assert found == {(2, 0, 1, 0), (3, 0, 2, 2), (3, 1, 1, 0)}
    texts = dict(map(tuple, drop_repeated_lines(docs).collect()))
    assert texts[2] == "\nMenu" and texts[3] == made_up(40, 10) and texts[4] is None
    assert repeated_lines(nothing).count() == 0


def test_fuzzy_lines_equal_all_pairs(spark):
    # made-up lines: one word changed in the middle, addresses, text without spaces, and lines that differ only at the end
    lines = [x for n in range(10, 31) for x in (made_up(n, 100 + n), edited(made_up(n, 100 + n), n // 2))]
    lines += ["https://en.wikipedia.org/wiki/history_of_france", "https://en.wikipedia.org/wiki/hitchhiking",
              "total number of registered users 1234", "total number of registered users 98",
              "total number of registered users by country and year",
              "".join(map(chr, range(0x4E00, 0x4E50))), "".join(map(chr, [*range(0x4E00, 0x4E28), *range(0x5E00, 0x5E28)])),
              "".join(map(chr, [*range(0x4E00, 0x4E4E), 0x6E00, 0x6E01])), "abcd", "abce"]
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in lines]
    group = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                group = [group[a] if g == group[b] else g for g in group]
    expected = {(i, group.index(g)) for i, g in enumerate(group) if group.index(g) != i}
    assert len(expected) >= 20
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(docs).select("id", "kept_id").collect()} == expected


def test_sketches_let_no_near_copy_go():
    """Two lines alone in a bucket are compared only if their sketches are close; no pair over the threshold may fail that."""
    rng, far, tried = random.Random(3), 0, 0
    for i in range(4000):
        line = made_up(rng.randint(8, 60), 5000 + i)
        other = edited(line, *rng.sample(range(len(line.split())), max(1, len(line.split()) // 12)))
        a, b = ({x[j:j + 5] for j in range(len(x) - 4)} for x in (line, other))
        if 0.75 <= len(a & b) / len(a | b) < 0.85:
            tried += 1
            sketch = signatures([line.encode(), other.encode()], i % 2)[1]
            far += int(sketch[0] ^ sketch[1]).bit_count() > _SKETCH_RADIUS
    assert tried > 1000 and not far


def test_different_lines_with_one_beginning_stay(spark):
    # made-up lines that agree in their first 32 characters
    rows = [(1, "https://en.wikipedia.org/wiki/history_of_france"), (2, "https://en.wikipedia.org/wiki/hitchhiking"),
            (3, "".join(map(chr, range(0x4E00, 0x4E40)))), (4, "".join(map(chr, [*range(0x4E00, 0x4E20), *range(0x5E00, 0x5E20)])))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in drop_repeated_lines(docs).collect()} == set(rows)


def test_archives_round_trip(spark, tmp_path):
    page, late = "<p>\r\n\r\nWARC/1.1\r\n" + "é" * 600, "<b>" + "x" * 2000
    rows = [(1, "http://a/1", page), (2, "http://a/2\r\nInjected: yes", page), (3, None, late), (4, "u", None), (5, "u", ""),
            (6, "u", "small"), (7, "u", "small"), (None, "u", late)]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archives"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    dates = {line[11:] for f in (tmp_path / "archives").glob("*.gz") for line in gzip.open(f, "rt", encoding="utf-8", newline="\r\n").read().split("\r\n")
             if line.startswith("WARC-Date: ")}
    assert all(abs(datetime.fromisoformat(d) - datetime.now(timezone.utc)) < timedelta(minutes=10) for d in dates) and dates
    found = {(r.id, r.payload_digest): r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        r = found[None if page_id is None else str(page_id), hashlib.sha1(payload).hexdigest()]
        original = {1: "2", None: "3"}.get(page_id)
        assert (r.record_type, r.refers_to) == (("revisit", original) if original else ("response", None))
        assert r.payload_bytes == len(payload) and r.payload == (None if original else payload)
