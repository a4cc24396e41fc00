"""The corpus operators against brute force, on small rows built here, odd ones included.

All texts, addresses, card numbers and tokens are made up for these tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runway.llm import (decontamination, language_id, license_scan, lm_scoring, mixing, near_dedup,
                        nearest_neighbours, personal_data, secret_scan, url_filter)
from runway.llm.components import connected_components
from runway.llm.columns import id_remainder

DOCUMENT = "doc_id bigint, text string, lang string, source string, hits int, component string"


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def documents(spark, texts, lang=lambda i: None, source=lambda i: None):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang(i), source(i), 7, "x") for i, t in enumerate(texts)], DOCUMENT)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(words)]


def test_url_rules(spark):
    rules = [url_filter.UrlRule("net/", "block"), url_filter.UrlRule("example.net/en/", "allow"), url_filter.UrlRule("a?.org", "block")]
    urls = ["http://WWW.Example.NET/en/x?q=/de/", "http://example.net/de/", "http://example.net", None, "", "no scheme",
            "http://notexample.net/en/", "http://x.com/example.net/en/", "https://b.ab.org#top", "http://abc.org/", "http://é.net/" + "y" * 5000]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("www.example.net", "example.net/en/", "allow")
    assert [got[i][1] for i in range(1, 11)] == ["net/", None, None, None, None, "net/", None, "a?.org", None, "net/"]
    assert got[3][0] == "" and got[3][2] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(1), [None, "", " \n", "one", "One", "two words", "two words"]
    for group in range(12):
        base = prose(group, rng.choice([8, 40, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 8))):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(100, 101)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_benchmark_passages_match_brute_force(spark, pass_bytes):
    items = [" ".join(prose(s, n, 30)) for s, n in ((1, 25), (2, 10), (3, 4), (4, 60))] + [None, "", "w1"]
    texts = [None, "", "?!"] + [" ".join(prose(9 + i, 60, 30)) for i in range(10)]
    texts += ["start " + items[0].upper().replace(" ", ", ") + " end", items[3][:150] + items[1]]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    expected = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in enumerate(items):
            own = split(passage)
            for at in range(len(own) - min(10, len(own)) + 1 if own else 0):
                window = own[at:at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = decontamination.find_passages(documents(spark, texts), benchmark, pass_bytes=pass_bytes)
    got = got.withColumn("hit", decontamination.words_hit("hits")).collect()
    assert {r["doc_id"]: (r["n_words"], r["hit"], r["items"]) for r in got} == expected


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_passages_in_repeated_rows_and_of_unnamed_items(spark, pass_bytes):
    passage, other = " ".join(prose(1, 12)), " ".join(prose(2, 15))
    benchmark = spark.createDataFrame([(None, passage), ("b", passage), ("a", other), (None, None)], "item_id string, text string")
    texts = [(1, passage), (1, passage), (1, other), (2, None), (2, None), (None, passage + " end")]
    docs = spark.createDataFrame([(i, t, None, None, 7, "x") for i, t in texts], DOCUMENT)
    got = decontamination.find_passages(docs, benchmark, pass_bytes=pass_bytes).collect()
    found = sorted(((r["doc_id"] or 0, r["n_words"], r["items"], [tuple(h) for h in r["hits"]]) for r in got))
    both = [["", "b"], [(0, 12)]]
    assert found == [(0, 13, *both), (1, 12, *both), (1, 12, *both), (1, 15, ["a"], [(0, 15)]), (2, 0, [], []), (2, 0, [], [])]
    assert decontamination.find_passages(docs.limit(0), benchmark, pass_bytes=pass_bytes).count() == 0
    assert all(r["items"] == [] for r in decontamination.find_passages(docs, benchmark.limit(0)).collect())


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_strict_identifiers_match_regular_expressions(spark):
    rng = random.Random(5)
    pieces = ["a@b.c", "x_", "@", ".", "-", " ", "+", "(", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111111",
              "+1 (555) 555-0100", "7", "0", "é", "\U0001F600", "\n", "word", "%", "d.e"]
    texts = [None, "", "5" * 30000, "a" * 30000 + "@"] + ["".join(rng.choices(pieces, k=25)) for _ in range(400)]
    got = personal_data.match_identifiers(documents(spark, texts)).select("doc_id", personal_data.spans_text(F.col("spans")).alias("spans"))
    for row in got.collect():
        text = texts[row["doc_id"]] or ""
        expected = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in (re.finditer(pattern, text) if len(text) < 1000 else ()) if valid(kind, m[0])]
        assert row["spans"] == ",".join(expected), text


def test_surroundings_reveal_unseen_identifiers(spark):
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "6011000990139424", "3530111333300000"] + \
            ["4222222222222220", "5105105105105100", "5555555555554444", "4000056655665556", "2223003122003222"]
    texts = [f"paid by card {card} today" for card in cards] + ["paid by card 378282246310005 today", "room 12 is free"]
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    added = {r["doc_id"]: [s["value"] for s in r["added"]] for r in found if r["added"]}
    assert added == {len(cards): ["378282246310005"]}
    masked = documents(spark, texts).join(personal_data.find_personal_data(documents(spark, texts)), "doc_id").select(
        "doc_id", personal_data.mask_spans(F.col("text"), F.concat("spans", "added")).alias("text"))
    assert {r["text"] for r in masked.collect()} == {"paid by card [CARD] today", "room 12 is free"}


def test_surroundings_reveal_other_shapes(spark):
    texts = [f"call +1 (555) 555-01{i} now" for i in range(10, 20)] + ["call 555-123-4567 now", "room 12 is free"]
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert {r["doc_id"]: [(s["kind"], s["value"]) for s in r["added"]] for r in found if r["added"]} == {10: [("phone", "555-123-4567")]}


def test_discovery_goes_on_until_nothing_is_new(spark):
    """Each word is trusted only once the value found beside the word before it is known."""
    texts = [f"{word} 10.0.0.{i}" for word in "abcdef" for i in range(8)] + ["a 10.0.0.8"]
    texts += [f"{word} host-{k}" for k, word in enumerate("abcdef")] + [f"{word} host-{k}" for k, word in enumerate("bcdef")]
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert {s["value"] for r in found for s in r["added"]} == {f"host-{k}" for k in range(6)}


def test_language_model_counts_and_gain(spark):
    texts = [None, "", "unseenword"] + [" ".join(prose(i % 30, 80, 5000)) for i in range(90)]
    rows = documents(spark, texts)
    got = lm_scoring.score_texts(rows, training=id_remainder("doc_id", 5) != 1).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lowered(t)) + [None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(t for i, own in enumerate(tokens) if not held_out[i] for t in own)
    total = sum(counts.values())
    for row in got:
        own = tokens[row["doc_id"]]
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(base)
    unseen = [r for r in got if held_out[r["doc_id"]]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert lm_scoring.score_texts(rows, training=F.lit(False)).filter("n_known > 0 or isnan(score)").count() == 0


def backoff_model(texts):
    """Reference for the automaton: word probabilities after any two words, from counts in dictionaries."""
    grams = [Counter() for _ in range(3)]
    for text in texts:
        own = ["<s>", "<s>", *text.split(), None]
        for i in range(2, len(own)):
            for length in range(3):
                grams[length][tuple(own[i - length:i + 1])] += 1
    totals = [lm_scoring.Totals.of(np.array(list(g.values()))) for g in grams]
    weights = [None] + [lm_scoring.prior_weight(a, b) for a, b in zip(totals, totals[1:])]
    n, discount = grams[0].total(), totals[0].discount
    contexts = Counter()
    for length in (1, 2):
        for gram, count in grams[length].items():
            contexts[gram[:-1]] += count

    def chance(context, word):
        if not context:
            return (grams[0][word,] - discount if grams[0][word,] else discount * len(grams[0])) / n
        m = weights[len(context)]
        return (grams[len(context)][*context, word] + m * chance(context[1:], word)) / (contexts[context] + m)

    return chance


def test_language_model_equals_backoff_by_dictionaries(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(w)}" for w in rng.zipf(1.4, size) if w < 200) for size in [0, 1, 2, 3, 3000, *range(5, 60)]]
    texts += texts[-5:] + ["w1 never w2 w1 never seen", "w1 w2 w1"]
    training = F.col("doc_id") < 50
    chance = backoff_model(texts[:50])
    got = lm_scoring.score_texts(documents(spark, texts), training).collect()
    assert len(got) == len(texts)
    for row in got:
        own = ["<s>", "<s>", *texts[row["doc_id"]].split(), None]
        assert row["score"] == pytest.approx(sum(np.log10(chance(tuple(own[i - 2:i]), own[i])) for i in range(2, len(own))))


def test_next_word_probabilities_add_up():
    """Over all words and the unknown one, after seen and unseen words."""
    texts = ["w0 w1 w2 w0 w1", "w3 w4 w5 w0", "w0 w2", "w0 w1 w2"]
    chance = backoff_model(texts)
    for context in [("w0", "w1"), ("w5", "w1"), ("other", "w0"), ("<s>", "<s>"), ("<s>", "w0"), ("other", "other")]:
        assert sum(chance(context, w) for w in [None, "unknown", *(f"w{i}" for i in range(6))]) == pytest.approx(1)


def test_stretches_of_a_text_score_like_the_whole():
    texts = pa.chunked_array([[" ".join(prose(i, 90, 40)) for i in range(9)] + ["", None]])
    runs = lm_scoring.TokenRuns(texts)
    counts = runs.counts(np.arange(11) % 2 == 0)
    automaton = lm_scoring.Automaton(runs, counts, [lm_scoring.Totals.of(c) for c in counts])
    assert automaton.walk(stretch=7).tolist() == automaton.walk().tolist()


def test_texts_scored_a_few_at_a_time_score_the_same():
    texts = [pa.scalar(" ".join(f"w{i * j % 7}" for j in range(4 * i))) for i in range(11)]
    runs = lm_scoring.TokenRuns(texts)
    counts = runs.counts(np.arange(11) % 2 == 0)
    totals = [lm_scoring.Totals.of(c) for c in counts]
    parts = list(runs.parts(tokens=30))
    assert len(parts) > 3 and sum(len(part.lengths) for part in parts) == 11
    walks = [lm_scoring.Automaton(part, counts, totals, runs.distinct()).walk() for part in parts]
    assert np.concatenate(walks).tolist() == lm_scoring.Automaton(runs, counts, totals).walk().tolist()


def test_language_model_takes_empty_tables_and_repeated_rows(spark):
    assert lm_scoring.score_texts(documents(spark, []), F.lit(True)).count() == 0
    rows = documents(spark, ["a b", "a b c"])
    twice = lm_scoring.score_texts(rows.union(rows), F.lit(True)).collect()
    assert sorted((r["doc_id"], r["n_known"], r["train_tokens"]) for r in twice) == [(0, 3, 14)] * 2 + [(1, 4, 14)] * 2


def test_nearest_neighbours_match_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=12).tolist() for _ in range(300)]
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [0.0] * 12, [float("nan")] + [1.0] * 11, vectors[11]
    rows = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, score double")
    got = defaultdict(list)
    for row in nearest_neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append(row["vec_id"])
    usable = [i for i in range(300) if i not in (7, 8, 9)]
    for query in range(0, 300, 20):
        near = sorted((i for i in usable if i != query), key=lambda i: (-round(float(np.dot(vectors[i], vectors[query])), 12), i))
        assert got[query] == near[:20]
    assert nearest_neighbours.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and with this that have from they which their would there about", "de": "der die und nicht ein ich auch sich mit sind noch nach wird",
             "fr": "les des est dans pour que qui sur avec une pas plus tout", "es": "los las una por con para como más pero sus este porque cuando"}
    rng, names = random.Random(3), list(words)
    texts = [" ".join(rng.choices(words[names[i % 4]].split(), k=12)) for i in range(200)] + [None, "", "12 %%"]
    rows = documents(spark, texts, lang=lambda i: names[i % 4] if i < 200 else None)
    model = language_id.fit_language_model(rows.filter("doc_id < 120"))
    got = {r["doc_id"]: r["language"] for r in language_id.identify_languages(rows, model).collect()}
    assert np.mean([got[i] == names[i % 4] for i in range(120, 200)]) > 0.95
    assert [got[i] for i in (200, 201, 202)] == ["und"] * 3
    untaught = language_id.fit_language_model(rows.limit(0))
    assert {r["language"] for r in language_id.identify_languages(rows, untaught).collect()} == {"und"}


def test_pipeline_keeps_texts_in_known_languages(spark):
    words = {"en": "the and with this that have from they which their would there about", "fr": "les des est dans pour que qui sur avec une pas plus tout"}
    rng, names = random.Random(3), list(words)
    texts = [" ".join(rng.choices(words[names[i % 2]].split(), k=30)) for i in range(200)]
    texts += ["съешь ещё этих мягких булок " * 5, "東京都は日本の首都です" * 5, None, "12 %%"]
    rows = documents(spark, texts, lang=lambda i: names[i % 2] if i < 200 else None).withColumn("n_chars", F.length("text"))
    kept = lambda df: {r["doc_id"] for r in corpus_pipeline.keep_identified_languages(spark, df, "").collect()}
    assert kept(rows) == set(range(200))
    assert kept(rows.withColumn("lang", F.lit(None).cast("string"))) == set(range(202))


def test_sources_stay_within_one_block_of_their_weights(spark):
    weights, blocks = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}, {"a": 100, "b": 60, "c": 30, "d": 10}
    order = sorted((place, name) for name, places in mixing.pfair_places(weights, blocks).items() for place in places)
    assert [place for place, _ in order] == list(range(200))
    done = Counter()
    for place, name in order:
        done[name] += 1
        assert all(abs(done[n] - weights[n] * (place + 1)) < 1 for n in weights)
    rows = documents(spark, ["t"] * 900, source=lambda i: None if i % 50 == 0 else "a" if i % 3 else "b")
    mixed = mixing.mix_sources(rows, {"a": 1.0, "b": 1.0}, block_rows=10)
    assert mixed.count() == 900 and mixed.select("doc_id").distinct().count() == 900
    assert max(r["count"] for r in mixed.groupBy("place").count().collect()) == 10
    assert mixing.mix_sources(rows.limit(0), {"a": 1.0}).count() == 0


def test_weights_between_thousandths_do_not_drift():
    weights = {"a": 0.33345, "b": 0.66655}
    places = mixing.pfair_places(weights, {"a": 33345, "b": 66655})
    for name, own in places.items():
        assert np.abs(np.arange(1, len(own) + 1) - weights[name] * (own + 1)).max() < 1


def test_small_sources_keep_their_own_weights(spark):
    """Three sources of 1600, 400 and 100 rows that share blocks are served 4 : 2 : 1 beside a named one."""
    sizes = {"big": 6400, "x": 1600, "y": 400, "z": 100}
    names = [name for name, size in sizes.items() for _ in range(size)]
    rows = documents(spark, ["t"] * len(names), source=lambda i: names[i])
    weights = mixing.tempered_weights(rows, most=1)
    assert weights == pytest.approx({"big": 80, mixing.OTHER: 70})
    mixed = mixing.mix_sources(rows, weights, block_rows=10).collect()
    # After 60 blocks nothing has run out; after 250, z and y have.
    early = Counter(r["source"] for r in mixed if r["place"] < 60)
    assert all(abs(early[n] - 600 * size ** 0.5 / 150) <= 11 for n, size in sizes.items())
    late = Counter(r["source"] for r in mixed if 400 <= r["place"] < 500)
    assert abs(late["x"] - 1000 / 3) <= 20 and late["y"] + late["z"] == 0


@pytest.mark.parametrize("name", sorted(license_scan.LICENSE_NOTICES))
def test_each_license_is_told_from_its_relatives(name):
    scanner, noise = license_scan.LicenseScanner(license_scan.LICENSE_NOTICES), "river stone cloud " * 40

    def found(notice):
        return [n["license"] for n in scanner.scan(f"{noise}. {notice} {noise}")]

    notice = license_scan.LICENSE_NOTICES[name]
    assert found(notice) == [name]
    assert found(notice.upper().replace(" ", " * ")) == [name]


def test_license_notice_without_its_rarest_words():
    notice = license_scan.LICENSE_NOTICES["MIT"]
    scanner = license_scan.LicenseScanner({"MIT": notice})
    words = decontamination.words_of(notice)
    leads = sorted({place for places in scanner.leads.values() for _, place in places})
    assert len(leads) == int(0.2 * len(words)) + 1
    for spared in leads[::5]:
        text = b" ".join(b"x" if i in leads and i != spared else word for i, word in enumerate(words)).decode()
        assert [n["license"] for n in scanner.scan("before " * 500 + text)] == ["MIT"]


def test_license_notices(spark):
    texts = [None, "", "mit license", "intro words. Released under the\n MIT License. Released under the MIT License. more",
             "x " + license_scan.LICENSE_NOTICES["MIT"].replace("free of charge", "free") + " y", "the license of the lake was under water"]
    got = {r["doc_id"]: [n["license"] for n in r["notices"]] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["MIT (short)"] * 2, 4: ["MIT"], 5: []}


def test_a_long_text_full_of_numbers_keeps_all_its_places(spark):
    text = " ".join(f"+4930{i:07d} or 10.0.{i % 256}.1 or" for i in range(3000))
    row = personal_data.match_identifiers(documents(spark, [text])).first()
    assert [s["kind"] for s in row["spans"]].count("ip") == 3000 and len(row["spans"]) == 6000
    assert all(text[s["start"]:s["end"]] == s["value"] for s in row["spans"])


def test_secrets_are_told_from_other_tokens(spark):
    rng = random.Random(4)
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{token()}" here' for _ in range(40)] + [f"order {rng.randrange(10 ** 16, 10 ** 17)} sent" for _ in range(40)] + [None, ""]
    got = {r["doc_id"]: len(r["secrets"]) for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert got == {i: int(i < 40) for i in range(82)}


def test_assigned_values_of_any_form_are_secrets(spark):
    # All passwords, keys and paths are made up for this test.
    rng = random.Random(4)
    values = ["Tr0ub4dor&3", "correct horse", "hunter", "wJal/K7MDENG/bPxRfiCY+EXAMPLE0"]
    texts = [f'password = "{values[0]}"', f"passphrase: '{values[1]}'", f'"pwd": "{values[2]}"', f"aws_secret_access_key = {values[3]}"]
    texts += [f"order {rng.randrange(10 ** 16, 10 ** 17)} sent" for _ in range(40)] + ["see /usr/share/doc/package12/readme"]
    texts += [f'token = "{rng.randrange(10 ** 20):x}"' for _ in range(40)] + ["author: Smith"]
    rows = documents(spark, texts)
    got = {r["doc_id"]: [s["value"] for s in r["secrets"]] for r in secret_scan.scan_secrets(rows).collect()}
    assert [got[i] for i in range(4)] == [[value] for value in values]
    assert all(not got[i] for i in [*range(4, 45), 85]) and all(len(got[i]) == 1 for i in range(45, 85))
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] == r["value"] for r in secret_scan.find_candidates(rows).collect())
    labels = spark.createDataFrame([("usr/share/doc/package12", ""), (values[3], "")], "value string, before string")
    assert [r[0] for r in labels.select(secret_scan.rule_label()).collect()] == [0.0, None]


def test_least_clean_score_looks_at_every_held_out_text(spark, monkeypatch):
    # Texts made up for the test: each names its own score, from 1 to 20,000 parts of 20,000.
    texts = spark.range(1, 20_001).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    told = F.struct(F.lit("en").alias("language"), (F.regexp_extract("text", "[0-9]+", 0).cast("double") / 20_000).alias("score"))
    monkeypatch.setattr(language_id, "predict_language", lambda model, text_column: told)
    assert language_id.least_clean_score(None, texts) == 20 / 20_000
