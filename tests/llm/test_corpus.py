"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import math
import operator
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardmart.llm import language, main_text, mixing, near_copies, packing, quality, sharding, similar_vectors, token_counts, url_rules
from cardmart.llm.storage import let_workers_import

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"xa": "the ing er ha nd ou st re".split(), "xb": "sch ung keit ein ver lich zu".split()}


@pytest.fixture(scope="module")
def vocabulary():
    return os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, a shared passage, junk, nulls and white space of all kinds."""
    rng = random.Random(5)
    passage, out = sentence(rng, "xa", 60), []
    for i in range(120):
        lang = "xb" if i % 3 == 0 else "xa"
        text = sentence(rng, lang, rng.choice([3, 40, 80, 300, 1500 if i % 40 == 0 else 90]))
        out.append([i, text + (" " + passage if i % 4 == 0 else ""), lang, f"s{i % 4}" if i % 9 else None, 0])
    base = sentence(rng, "xa", 200).split()
    for i in range(120, 150):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(200)] = sentence(rng, "xa", 1)
        out.append([i, " ".join(words).upper() if i % 5 == 0 else "  \n".join(words), "xa", "s0", 0])
    odd = [None, "", " \t\n ", "#$%", "one", "One", "a b c", "<|endoftext|> x  yé中", "a\x0bb\x1cc d e f g"]
    out += [[150 + i, text, None, None, None] for i, text in enumerate(odd)]
    return [tuple(r) for r in out] + [tuple(out[7])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    let_workers_import(spark)
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_library(docs, empty, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    got = token_counts.with_token_counts(docs, vocabulary).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert got and all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in got)
    assert all(r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 1024) for r in got)
    assert token_counts.with_token_counts(empty, vocabulary).count() == 0


def test_packing_places_every_token_once(docs, empty, rows, vocabulary):
    library, texts = Tokenizer.from_file(vocabulary), {r[0]: r[1] for r in rows}
    got = packing.packed(docs, vocabulary).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    covered, sequences = Counter(), defaultdict(list)
    for r in got:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert len(piece) == r.length > 0 and zlib.crc32(piece.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        covered.update((r.doc_id, t) for t in range(r.start, r.start + r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = Counter(r[0] for r in rows)
    assert covered == Counter({(i, t): copies[i] for i in ids for t in range(len(ids[i]))})
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert sum(covered.values()) > 0.9 * 1024 * (len(sequences) - 3)
    assert packing.packed(empty, vocabulary).count() == 0


def test_packing_keeps_all_limits():
    rng = random.Random(1)
    tokens = [rng.choice([1, 2, 30, 200, 1500]) for _ in range(300)]
    loss = [rng.randint(0, t) for t in tokens]
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=100)
    used, covered = defaultdict(lambda: [0, 0, 0]), Counter()
    for i, start, length, sequence, _ in packing.pack(tokens, loss, limits):
        covered[i] += length
        bearing = max(0, start + length - max(start, tokens[i] - loss[i]))
        used[sequence] = [a + b for a, b in zip(used[sequence], (length, 1, bearing))]
    assert covered == Counter(dict(enumerate(tokens)))
    assert all(a <= 256 and b <= 8 and c <= 100 for a, b, c in used.values())


def brute_groups(rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} if words else set()

    sets, root = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_copies_equal_brute_force(docs, empty, rows, monkeypatch):
    wanted = brute_groups(rows)
    got = near_copies.near_copy_groups(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted
    monkeypatch.setattr(near_copies, "FAMILY", 5)  # families of several blocks
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs).collect()} == wanted
    kept = near_copies.keep_one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} == {g for _, g in wanted.values()} and kept.columns == docs.columns
    assert near_copies.near_copy_groups(empty).count() == 0


def test_chains_of_shared_passages_are_no_family(spark):
    rng = random.Random(9)
    passages = [sentence(rng, "xa", 80) for _ in range(61)]
    # Each invented text shares a passage with the next; the last is nearly the first.
    made = [(i, f"{passages[i]} {passages[i + 1]}") for i in range(60)]
    made.append((60, f"{made[0][1]} {sentence(rng, 'xa', 5)}"))
    sets = near_copies.shingle_sets(spark.createDataFrame(made, "doc_id long, text string"), 85).cache()
    keys = {r.key: r.doc_id for r in sets.collect()}
    tokens = near_copies.front_tokens(sets, 85, 3).cache()
    assert len({keys[r.key] for r in tokens.collect()}) > 50
    assert {frozenset((keys[r.key], keys[r.other])) for r in near_copies.meetings(tokens, sets, 85, 3).collect()} == {frozenset((0, 60))}


@pytest.mark.parametrize("few", [2, 32])
def test_outlines_never_part_linked_sets(monkeypatch, few):
    monkeypatch.setattr(near_copies, "FEW", few)
    rng = np.random.default_rng(2)
    for size in (3, 60, 64, 65, 70, 500, 515, 1100):
        first = rng.integers(0, 1 << 63, size=size, dtype=np.uint64)
        second = np.append(first, rng.integers(0, 1 << 63, size=size * 15 // 85, dtype=np.uint64))
        found = [{o["level"]: o["bits"] for o in near_copies.outlines(s, 85)} for s in (first, second, second)]
        common = set(found[0]) & set(found[1])
        assert common
        for level in common:
            bits = np.frombuffer(b"".join(f[level] for f in found), dtype="<u8").reshape(3, -1)
            a, b = near_copies.similar_outlines(np.zeros(3), np.array([len(first), len(second), len(second)]), bits, 85)
            assert set(a) | set(b) == {0, 1, 2}


def test_one_row_of_each_group_stays(docs, rows, spark):
    groups = {g for _, g in brute_groups(rows).values()}
    kept = near_copies.keep_one_of_each(docs.union(docs)).collect()  # a table loaded twice
    assert sorted(r.doc_id for r in kept) == sorted(groups)
    text, other = (sentence(random.Random(i), "xa", 80) for i in (20, 21))
    made = [(None, text, "xa", "s0", 0), (None, text, "xa", "s1", 0), (7, text, "xa", "s0", 0), (3, text, "xa", "s0", 0), (7, other, "xa", "s0", 0)]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(made, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(3, text), (7, other)])


def test_pipeline_drops_a_copy_with_a_fifth_added(spark):
    rng = random.Random(4)
    text = sentence(rng, "xa", 500)
    made = [(1, text, "xa", "s0", 0), (2, f"{text} {sentence(rng, 'xa', 100)}", "xa", "s0", 0), (3, sentence(rng, "xa", 500), "xa", "s0", 0)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(made, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_languages_of_held_out_documents(docs, empty):
    model = language.train(docs.filter(~language.held_out()))
    found = language.with_language(docs, model).select("doc.*", "lang_pred", "score").withColumn("held", language.held_out()).collect()
    labelled = [r for r in found if r["lang"] and r["held"]]
    assert sum(r.lang == r.lang_pred for r in labelled) >= 0.95 * len(labelled)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in found)
    assert language.with_language(docs, language.train(empty)).filter("lang_pred <> 'und'").count() == 0


def test_texts_in_no_known_language_are_dropped(spark, docs):
    rng = random.Random(6)
    untaught = [" ".join("".join(rng.choices("ko mi pua lani wai hoo".split(), k=rng.randint(1, 3))) for _ in range(90)) for _ in range(10)]
    letters = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(90)) for _ in range(10)]
    odd = spark.createDataFrame([(2000 + i, text, None, "s0", 0) for i, text in enumerate(untaught + letters)], DOCS)
    clean = docs.filter("lang IS NOT NULL")
    kept = {r.doc_id for r in language.keep_known(clean.union(odd)).collect()}
    assert not {i for i in kept if i >= 2000} and len(kept) >= 0.99 * clean.select("doc_id").distinct().count()


@pytest.mark.parametrize("languages", [5, 200])
def test_gibberish_is_no_language_however_many_there_are(languages):
    rng, texts, names = random.Random(7), [], []
    syllables = [[" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)).replace(" ", "") for _ in range(12)] for _ in range(languages)]

    def text(known):
        return " ".join("".join(rng.choices(known, k=rng.randint(1, 3))) for _ in range(80))

    for name, known in enumerate(syllables):
        texts += [text(known) for _ in range(20)]
        names += [f"l{name}"] * 20
    model = language.fit([language.grams(t) for t in texts], names)
    gibberish = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)) for _ in range(50)]
    assert not model.knows(gibberish).any()
    assert model.knows([text(known) for known in syllables]).mean() > 0.9


def test_unlabelled_documents_all_stay(spark):
    made = spark.createDataFrame([(1, "some words", None, None, 0), (2, None, None, None, 0)], DOCS)
    assert language.keep_known(made).count() == 2


def test_quality_measures_and_verdicts(docs, empty, rows, spark):
    def repeated(words):
        windows = Counter(zip(words, words[1:], words[2:]))
        return len({i + d for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)})

    junk = [(1000 + i, text, None, None, None) for i, text in enumerate(
        ["x | " * 90, "Ab\nAb\nAb cd\n\n", "&&& ".join(f"w{i}" for i in range(80)), " ".join(["la le lu"] * 40)])]
    texts = {r[0]: r[1] or "" for r in rows + junk}
    for r in quality.judged(docs.union(spark.createDataFrame(junk, DOCS))).select("doc.doc_id", "*").collect():
        text = texts[r.doc_id]
        words, lines = text.replace("\x1c", "\0").encode().split(), [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert r.n_words == len(words) and r.word_chars == len(b"".join(words).decode())
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated(words) and r.base_failed == (len(words) < 50 or 2 * repeated(words) > len(words))
        assert not (r.kept and r.base_failed)
    assert quality.keep_good(empty).count() == 0


def test_mix_reaches_its_targets(docs, empty):
    sizes = docs.select("doc_id", "source", mixing.n_words(docs.text).alias("size"))
    got = mixing.mixed(sizes, block=20).collect()
    assert len(got) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in got)
    by_source = defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
    names = sorted((s for s in by_source if s is not None)) + [None]
    total, weight = sum(r.size for r in got), {s: 1 + i % 3 for i, s in enumerate(names)}
    size = {s: sum(r.size for r in by_source[s]) for s in names}
    target, open_ = {}, set(names)
    while True:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 3 * size[s]}
        if not above:
            break
        target |= {s: 3 * size[s] for s in above}
        open_ -= above
    target |= {s: level * weight[s] for s in open_}
    for s in names:
        assert by_source[s][0].target == pytest.approx(target[s])
        assert sum(r.taken for r in by_source[s]) == pytest.approx(target[s], abs=20)
    assert mixing.repeated(docs).columns == docs.columns and mixing.repeated(empty).count() == 0


def test_mix_rates_equal_a_direct_solver(spark):
    lengths = {"long": [200_000] + [300] * 50, "even": [80] * 40, "wide": [1, 7, 90, 1_000, 20_000] * 3, None: [5, 500]}
    wanted = {"long": 4_000.0, "even": 3 * 3_200.0, "wide": 150_000.0, None: 505.0}
    counts = spark.createDataFrame([(s, n, k) for s in lengths for n, k in Counter(lengths[s]).items()], "source string, size long, rows long")
    goals = spark.createDataFrame([(s, sum(lengths[s]), t) for s, t in wanted.items()], "source string, source_size long, target double")
    found = {r.source: r.multiplier for r in mixing.multipliers(counts, goals).collect()}
    assert set(found) == set(wanted)

    def rates(source, m):
        return [min(3.0, math.exp(min(n * m, 9))) for n in lengths[source]]

    for s, target in wanted.items():
        low, high = -2.0, 2.0
        for _ in range(200):
            middle = (low + high) / 2
            below = sum(map(operator.mul, lengths[s], rates(s, middle))) < target
            low, high = (middle, high) if below else (low, middle)
        assert rates(s, found[s]) == pytest.approx(rates(s, high), abs=1e-5)


def test_mix_takes_whole_texts(spark):
    rng = random.Random(8)
    sizes = {"s0": [3000] + [40] * 20, "s1": [100] * 30, "s2": [70] * 40}  # one text holds most words of s0
    made = [(i, sentence(rng, "xa", n).replace(" ", "\n", 5), "xa", s, 0) for i, (s, n) in enumerate((s, n) for s in sizes for n in sizes[s])]
    texts, taken = {r[0]: r[1] for r in made}, Counter()
    for r in mixing.repeated(spark.createDataFrame(made, DOCS)).collect():
        assert r.text == texts[r.doc_id]
        taken[r.source] += len(r.text.split())
    total = sum(map(sum, sizes.values()))
    assert all(abs(taken[s] - total * w / 6) < max(sizes[s]) for s, w in zip(sizes, (1, 2, 3)))


def test_shards_are_even_and_gapless(docs, empty):
    got = sharding.with_slots(sharding.kd_shards(sharding.measured(docs), 5), block=10).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(got) == docs.count() and set(shards) == set(range(5)) and max(sizes) < 1.5 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.with_slots(sharding.kd_shards(sharding.measured(empty), 5)).count() == 0


def test_copies_share_a_shard(spark):
    rng = random.Random(11)
    texts = [sentence(rng, "xa", 60) for _ in range(2000)]
    # Copies from several sources, and one text that fills a third of the table.
    made = [(i, texts[i % 1700], "xa" if i % 2 else "xb", f"s{i % 7}", 0) for i in range(2000)]
    made += [(3000 + i, "the same words again and again " * 10, "xa", f"s{i % 7}", 0) for i in range(1000)]
    measured = sharding.measured(spark.createDataFrame(made, DOCS)).cache()
    shards, sizes = defaultdict(set), Counter()
    for r in sharding.kd_shards(sharding.with_equal_texts_alike(measured, 6), 6).collect():
        shards[r.text_hash].add(r.shard)
        sizes[r.shard] += r.size
    assert sum(len(s) > 1 for s in shards.values()) == 1
    assert len(sizes) == 6 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).astype("float32")
    vectors[50:90] = vectors[3]  # ties
    made = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    whole = similar_vectors.whole_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")).cache()
    got = defaultdict(list)
    for r in similar_vectors.top_k(whole, whole.filter("vec_id % 50 = 0"), shard=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    values = np.floor(256 * vectors.astype(float)).astype(int)
    for q in range(0, 400, 50):
        scores = values @ values[q]
        assert got[q] == [(i, scores[i]) for i in sorted(set(range(400)) - {q}, key=lambda i: (-scores[i], i))[:5]]
    assert len(got) == 8


def test_url_rules(spark):
    urls = {
        "https://A.example.COM/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/x?q=/": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://x.net/fr/9#a": ("x.net", "/fr/9", "net/fr/", "block"),
        "http://com/": ("com", "/", "com/", "allow"), "notcom.example.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    let_workers_import(spark)
    made = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(made).collect()}
    assert [got[i][:3] for i in range(6)] == [u[:3] for u in urls.values()]
    assert all(got[i][3] == u[3] for i, u in enumerate(urls.values()) if u[2])
    assert url_rules.judged_urls(made.limit(0)).count() == 0


def test_main_text(spark):
    article = "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><li>menu</nav><div class='ad'>buy</div>" \
        "<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four</p><aside>no</aside><section id=comments><p>no</p></section></article><footer>no"
    notice = "this site stores small files to remember what you like to read here"
    stories = [" ".join(f"{word}{i}" for word in "a story with words that no other page has".split()) for i in range(3)]
    plain = [f"<body><div><p>{notice}</p><p>{story}</p></div>" for story in stories]
    pages = [(0, "http://a.test/", article), (1, "http://a.test/1", None), (2, None, "")] + [(3 + i, "http://b.test/x", p) for i, p in enumerate(plain)]
    let_workers_import(spark)
    made = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.main_texts(made).collect()}
    assert got[0].text == "A & B\none two three\nfour" and got[1].text == got[2].text == "" and got[0].n_chars == len(got[0].text)
    assert [got[3 + i].text for i in range(3)] == stories
    assert main_text.main_texts(made.limit(0)).count() == 0


@pytest.mark.parametrize(("html", "text"), [
    ('<article class="post no-sidebar"><p>story</p></article>', "story"),
    ('<article class="notice"><p>story</p></article>', "story"),
    ('<div class="sidebar content"><article>story</article></div><div class="ad">buy</div>', "story"),
    ('<article><div class="post-header"><h1>head</h1></div>story <span class="share">send</span>ends</article>', "head\nstory ends"),
])
def test_labels_never_drop_an_article(html, text):
    assert "\n".join(main_text.open_blocks(html)) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<div id="comments"><article><p>reader says hi</p></article></div>', ""),
    ('<article><p>story</p><div class="comment-list">hi</div><div class="site-footer">end</div></article>', "story"),
    ('<article><p>story</p></article><section class="comments"><article>hi</article></section><div class="related"><article>more</article></div>', "story"),
    ('<article><p>story</p></article><div class="sidebar"><article>teaser</article></div>', "story"),
    ('<article><p title="a > b">story</p><p class="x>open quote</p></article>', "story\nopen quote"),
])
def test_readers_and_other_articles_are_no_main_text(html, text):
    assert "\n".join(main_text.open_blocks(html)) == text


@pytest.mark.parametrize("part", ["<a ", "<div><p>", '<div class="ad">', '<a title="x>'])
def test_long_broken_pages_are_read_in_one_pass(part):
    def seconds(length):
        start = time.process_time()
        main_text.open_blocks(part * (length // len(part)))
        return time.process_time() - start

    assert seconds(800_000) < 16 * max(seconds(100_000), 0.02)


def test_repeated_passages_equal_counting_all(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(12)]
    found = Counter(p for t in texts for p in {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)})
    wanted = {int(main_text.passages(list(p), 5)[0]) for p, uses in found.items() if uses >= 4}
    assert wanted and set(main_text.repeated_passages([main_text.word_hashes(t.split()) for t in texts], 5, 4).tolist()) == wanted


def test_passages_shared_within_a_host(spark):
    rng = random.Random(9)
    notice, quote = sentence(rng, "xa", 20), sentence(rng, "xa", 15)
    stories = [sentence(rng, "xb", 60) for _ in range(100)]
    # Notices stand inside the articles; two pages quote the same words.
    made = [(i, "http://a.test/x", f"<article><p>{story}</p><p>{notice}</p>{quote if i < 2 else ''}</article>") for i, story in enumerate(stories)]
    # One article under several addresses, alone on its host.
    made += [(200 + i, f"http://b.test/{i}", f"<div>{stories[0]}</div>") for i in range(4)]
    let_workers_import(spark)
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {i: story + (f"\n{quote}" if i < 2 else "") for i, story in enumerate(stories)} | {200 + i: stories[0] for i in range(4)}


def test_passages_are_looked_for_in_all_texts(spark, monkeypatch):
    monkeypatch.setattr(main_text, "TOGETHER", 4)
    rng = random.Random(12)
    notices = [sentence(rng, "xa", 14) for _ in range(8)]
    # Invented texts, each with a third of the notices or so: groups differ in what they hold most of.
    made = [("a.test", " ".join([sentence(rng, "xb", 20), *rng.sample(notices, 3)])) for _ in range(60)]
    uses = [sum(notice in text for _, text in made) for notice in notices]
    share = sorted(uses)[4] / len(made)
    rows = spark.createDataFrame(made + made[:30], "host string, text string").repartition(3)
    found = {p for r in main_text.shared_passages(rows, 14, share, 3).collect() for p in r.shared}
    assert found == {int(main_text.passages(n.split(), 14)[0]) for n, times in zip(notices, uses, strict=True) if times >= share * len(made)}
