"""Quality rules, fingerprints, the n-gram join, licences and mixtures against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareline.llm import license_search, line_frequency, mixing, ngram_join, simhash
from fareline.llm.components import connected_components
from tests.llm.corpora import no_documents, odd_documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_signals_of_known_text():
    text = "a b c d a b c\n\nx $#\nx $#\n \t"
    assert line_frequency.signals(text) == (11, 13, 4, 1, 6)
    assert line_frequency.signals("") == (0, 0, 0, 0, 0)


def plain_signals(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(l in lines[:i] for i, l in enumerate(lines)), len(repeated)


def test_signals_equal_a_plain_count(spark):
    rng = random.Random(11)
    parts = ["a", "b", "é#", "中|", "x<y", "\u3000", "a b a", "100%", "😀"]
    texts = ["".join(rng.choice(parts) + rng.choice(" \n\t\r\v  ") for _ in range(rng.randint(0, 150))) for _ in range(200)]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    for r in line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        n_words, *_, n_repeated = expected = plain_signals(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (n_words < 50 or 100 * n_repeated > 50 * n_words) and not (r["kept"] and r["base_failed"])


def test_frequent_lines_of_a_host_go_and_depleted_documents_too(spark):
    rng = random.Random(2)
    menu = "Home 1 | About | Contact " + "menu " * 30
    rows = [(i, f"{menu.replace('1', str(i))}\n{prose(rng, 80)}", "host") for i in range(12)]
    rows += [(100 + i, f"{menu.upper()}\n{prose(rng, 25)}", "host") for i in range(3)]
    rows += [(200, f"{menu}\n{prose(rng, 25)}", "other")]
    copied = prose(rng, 80)
    rows += [(300 + i, copied, "host") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in line_frequency.judge_documents(documents, max_documents=10).collect()}
    assert all("menu" not in judged[i]["clean_text"] and judged[i]["kept"] for i in range(1, 12))
    assert "menu" in judged[0]["clean_text"]
    assert not any(judged[100 + i]["kept"] or judged[100 + i]["base_failed"] for i in range(3))
    assert judged[200]["kept"] and all(judged[300 + i]["kept"] for i in range(20))


def test_frequent_lines_depend_on_the_share_of_a_host(spark):
    rng = random.Random(3)
    rows = []
    for host, n, n_menu, n_short in (("small", 60, 12, 2), ("large", 3000, 600, 110)):
        for k in range(n):
            extra = ["Home | About | Contact"] * (k < n_menu) + ["Read more."] * (k >= n - n_short)
            rows.append((len(rows), "\n".join([*extra, prose(rng, 60)]), host))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = [(r["source"], r["clean_text"]) for r in line_frequency.judge_documents(documents).collect()]
    assert Counter(host for host, text in clean if "Home" in text) == {"small": 1, "large": 1}
    assert Counter(host for host, text in clean if "Read more." in text) == {"small": 2, "large": 110}


def test_near_copies_keep_their_common_lines(spark):
    rng = random.Random(4)
    base = prose(rng, 120).split("\n")
    rows = [(k, "\n".join([*base[: k % 13], f"{base[k % 13]} edit{'abcdefgh'[k // 13]}", *base[k % 13 + 1 :]]), "host") for k in range(104)]
    rows += [(1000 + k, "\n".join(["Home | About | Contact"] * (k < 30) + [prose(rng, 60)]), "host") for k in range(100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in line_frequency.judge_documents(documents).collect()}
    assert all(judged[k]["clean_text"] == text and judged[k]["kept"] for k, text, _ in rows[:104])
    assert sum("Home" in r["clean_text"] for r in judged.values()) == 1


def test_quality_of_odd_documents(spark):
    rows = line_frequency.judge_documents(odd_documents(spark)).collect()
    assert Counter((r["doc_id"], r["n_words"]) for r in rows) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in odd_rows())
    assert line_frequency.judge_documents(no_documents(spark)).count() == 0


def test_edited_fingerprints_follow_the_order_of_ids(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    rows = sorted(set(rows), key=lambda r: r[0])
    documents = spark.createDataFrame(rows, odd_documents(spark).schema)
    texts = [r[1] or "" for r in rows]
    for ranges in (1, 5):
        found = {r["doc_id"]: r for r in simhash.edited_fingerprints(documents, ranges).collect()}
        assert len(found) == len(rows)
        for k, (row, text) in enumerate(zip(rows, texts)):
            following, half = texts[(k + 1) % len(texts)], len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            r = found[row[0]]
            assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
            assert bytes.fromhex(r["edited_fingerprint"]) == simhash.fingerprint(edited)
            assert r["near_next"] == simhash.likeness(simhash.fingerprint(text), simhash.fingerprint(following))
    assert simhash.edited_fingerprints(odd_documents(spark), 4).count() == len(odd_rows())
    assert simhash.edited_fingerprints(no_documents(spark), 4).count() == 0


@pytest.mark.parametrize(("radius", "blocks"), [(6, 8), (3, 4), (0, 2), (14, 6)])
def test_radius_search_finds_all(spark, radius, blocks):
    rng = random.Random(radius)
    prints = [rng.getrandbits(128) for _ in range(40)]
    for base in prints[:20]:
        prints += [base ^ sum(1 << b for b in rng.sample(range(128), k)) for k in (1, 3, radius, radius + 1)]
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints + prints[:2]] + [(None,)], "fingerprint string")
    found = simhash.within_radius(table, table, radius, blocks).collect()
    expected = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= radius}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_radius_search_finds_near_copies(spark):
    rng = random.Random(6)
    pairs = []
    for _ in range(40):
        words = prose(rng, 150).split()
        edited = list(words)
        for at in rng.sample(range(150), 3):
            edited[at] = f"new{at}"
        pairs.append(tuple(simhash.fingerprint(" ".join(text)).hex() for text in (words, edited)))
    table = spark.createDataFrame([(p,) for pair in pairs for p in pair], "fingerprint string")
    found = {(r["fingerprint"], r["found"]) for r in simhash.within_radius(table, table).collect()}
    assert sum(pair in found for pair in pairs) >= 38


def brute_force_groups(rows):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= 80 * len(one | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = defaultdict(list)
    for row, g in zip(rows, group):
        lowest[g] += [row[0]] if row[0] is not None else []
    return Counter((row[0], len(s), min(lowest[g], default=None)) for row, s, g in zip(rows, sets, group))


def test_linked_documents_equal_brute_force(spark):
    rng = random.Random(9)
    rows = odd_rows()
    base = prose(rng, 70).split(" ")
    for k in range(60):  # copies around the threshold, which link only by way of each other
        words = list(base)
        for at in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[at] = rng.choice(["", "new", f"w{k}"])
        rows.append((1000 + k, " ".join(words), "s", 0, ""))
    documents = spark.createDataFrame(rows, odd_documents(spark).schema)
    for share in (1 / 1000, 1 / 10):
        assert Counter(map(tuple, ngram_join.linked_documents(documents, share=share).collect())) == brute_force_groups(rows)


def test_near_copies_without_an_id_link_others(spark):
    rng = random.Random(8)
    rows = []
    for k in range(3):
        base = prose(rng, 100).split()
        rows.append((None, " ".join(base)))
        for doc_id, places in ((10 * k, (20, 40)), (10 * k + 1, (60, 80))):
            rows.append((doc_id, " ".join("edited" if at in places else word for at, word in enumerate(base))))
    found = ngram_join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == brute_force_groups(rows)
    assert {r["component_id"] for r in found} == {0, 10, 20}


def test_members_of_a_bucket_meet_the_most_copied_set(spark):
    rows = [(1, 2, 10, [7, 8]), (2, 5, 11, [7]), (3, 5, 12, [7, 9]), (4, 1, 13, [8, 9]), (5, 1, 14, [6])]
    members = ngram_join.bucket_members(spark.createDataFrame(rows, "set_key long, copies long, n long, first array<long>"))
    assert set(map(tuple, members.collect())) == {(1, 10, 2, 11), (3, 12, 2, 11), (4, 13, 1, 10), (4, 13, 3, 12)}
    # A window would sort each bucket whole in one task.
    assert "Window" not in members._jdf.queryExecution().optimizedPlan().toString()


def test_no_documents_have_no_links(spark):
    assert ngram_join.linked_documents(no_documents(spark)).count() == 0


def test_sketches_never_exceed_the_distance_of_sets():
    rng = np.random.default_rng(4)
    for n in (1, 15, 16, 17, 300):
        one = np.unique(rng.integers(0, 2**64, n, np.uint64))
        other = np.unique(np.concatenate([one[: -(n // 9) or None], rng.integers(0, 2**64, n // 9, np.uint64)]))
        apart = len(np.setxor1d(one, other))
        linked = apart <= ngram_join.most_apart(len(one), len(other))
        close = list(ngram_join.close_pairs(np.array([len(one), len(other)]), np.array([0, 1]), [ngram_join.parity_sketch(s) for s in (one, other)]))
        assert close or not linked


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_licence_places_and_errors():
    words = license_search.normalised("See the Apache-License; GNU General Public License, mit licence. CC BY cc by!")
    assert license_search.exact_places(words, license_search.PHRASES) == [(2, "apache"), (4, "gpl"), (10, "cc-by"), (12, "cc-by")]
    found = {(x["label"], x["first_word"], x["last_word"], x["errors"]) for x in license_search.fuzzy_places(words, license_search.NOTICES)}
    assert found == {("apache", 2, 3, 0), ("gpl", 4, 7, 0), ("mit", 8, 9, 1)}
    assert license_search.fuzzy_places(license_search.normalised("a patchy licence"), license_search.NOTICES) == []


def test_licence_places_equal_a_plain_search(spark):
    rng = random.Random(13)
    parts = [*" ".join(license_search.PHRASES).split(), "GNU General Public License", "cc-by", "MIT licence", "né", "the"]
    texts = [rng.choice(" -.\n").join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for r in license_search.scan_licenses(table).collect():
        words = word.findall("".join(c.lower() if c.isascii() else c for c in texts[r["doc_id"]]))
        places = [(i, label) for i in range(len(words)) for phrase, label in license_search.PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        found = (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
        assert found == (len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(r["labels"].split(","))


def test_seeded_notice_search_finds_what_a_full_scan_finds():
    import regex

    rng = random.Random(14)
    for _ in range(300):
        phrase = rng.choice(list(license_search.NOTICES))
        edited = list(phrase)
        for _ in range(rng.randint(0, len(phrase) // 10 + 1)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "x", "e "])
        words = license_search.normalised(f"{prose(rng, 20)} {''.join(edited)} {prose(rng, 20)}")
        pattern = regex.compile(rf"(?<= )(?:{phrase}){{e<={len(phrase) // 10}}}(?= )")
        found = license_search.fuzzy_places(words, {phrase: "label"})
        assert bool(found) == bool(pattern.search(words.decode()))


def test_word_indices_follow_places_in_any_order():
    words = license_search.normalised("one two three four")
    index = license_search.word_index(words)
    assert [index(words.index(w)) for w in (b" two", b" four", b" one", b" three")] == [1, 3, 0, 2]


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    rng = random.Random(15)
    words = list({"".join(rng.choices("abé中", k=rng.randint(1, 9))) for _ in range(500)})
    text = "".join(w + rng.choice([" ", "\n\t", "  "]) for w in words * 2).encode()
    alone = [int(ngram_join.word_hashes(w.encode())[0]) for w in words]
    assert len(set(alone)) == len(words)
    assert ngram_join.word_hashes(text).tolist() == alone * 2
    monkeypatch.setattr(ngram_join, "SEGMENT", 50)
    assert ngram_join.word_hashes(text).tolist() == alone * 2
    assert not len(ngram_join.word_hashes(b" \n ")) and not len(ngram_join.word_hashes(b""))


def test_licence_scan_of_odd_documents(spark):
    rows = license_search.scan_licenses(odd_documents(spark)).collect()
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert Counter((r["doc_id"], r["n_words"]) for r in rows) == Counter((r[0], len(words.findall((r[1] or "").lower()))) for r in odd_rows())
    assert license_search.scan_licenses(no_documents(spark)).count() == 0


def test_source_targets_share_the_excess(spark):
    sizes = {"B": 10, "a": 1000, "é": 500, None: 40, "c": 0}
    rows = [(s, n) for s, n in sizes.items()]
    found = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    weights = dict(zip(["B", "a", "c", "é", None], [5, 2, 1, 5, 2]))
    target, free = {}, set(sizes)
    while free:
        level = (1.5 * sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if full else weights[s] * level for s in full or free}
        free -= full or free
    assert found == pytest.approx(target)


def test_mixture_comes_near_its_targets(spark):
    mixed = mixing.mix_sources(odd_documents(spark))
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(odd_documents(spark).repartition(3)).collect()))
    assert all(0 <= r["copies"] <= 2 for r in rows)
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in odd_rows())
    assert mixing.repeated(mixed).count() == sum(r["copies"] for r in rows)
    rng = random.Random(1)
    many = spark.createDataFrame([(i, prose(rng, rng.randint(5, 60)), f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix_sources(many).collect():
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert taken == pytest.approx(target, rel=0.02)
    assert mixing.mix_sources(no_documents(spark)).count() == 0
