"""The training-data operators on small made-up rows, against brute-force versions and known answers."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ingot.llm import (chat, decontaminate, language_id, language_model, mixing, pii, quality, simhash,
                       succinct, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size long, start long"


def words(n: int, seed: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and to in".split()) if rng.random() < 0.4 else
                    "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Null, empty, long and repeated texts, null columns, and columns whose names the operators use themselves."""
    long_text = words(30_000, 1)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, long_text), (6, words(80, 2)), (6, words(80, 2)),
            (7, words(60, 3) + " " + words(70, 4)), (8, words(90, 5) + " " + words(70, 4)), (9, "x"), (10, words(200, 6))]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None if i % 3 else "web", 0, "f", 7, 7) for i, t in rows],
                                 SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_and_verdicts(documents, nothing):
    base, _, _ = quality.measure("a b c a b c\nx #\nx #\n \n")
    assert base == [10, 10, 2, 1, 6]
    references = quality.learn_references(documents)
    assert set(references) == {"en"} and quality.learn_references(nothing) == {}
    rows = [r for r in documents.select("doc_id", quality.judge(F.col("text"), references).alias("v")).collect()]
    kept = {r["doc_id"]: r["v"]["kept"] for r in rows}
    assert len(rows) == 11 and not any(kept[i] for i in (1, 2, 3, 9)) and all(kept[i] for i in (4, 5, 6, 10))
    junk = documents.sparkSession.createDataFrame([(" | ".join(words(120, 7).split()) + " %%% $$$" * 40,)], "text string")
    assert not junk.select(quality.judge(F.col("text"), references)["kept"]).first()[0]
    assert nothing.select(quality.judge(F.col("text"), {})).count() == 0


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    assert np.allclose(quality.divergence(np.array([[2, 2, 0], [0, 0, 9], [0, 0, 0]]), np.array([0.5, 0.5, 0])), [0, 1, 0])


def test_near_duplicates_match_all_pairs(spark, nothing):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(150)]
    for v in values[:60]:
        for _ in range(4):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values += [values[0] ^ 1 << b for b in range(64)]
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    filed = (spark.createDataFrame([(v,) for v in signed], "v long").select("v", simhash.buckets(F.col("v"), 4, 3).alias("b"))
             .select("b.bucket", F.col("v").alias("fingerprint"), "b.own").orderBy("bucket").toPandas())
    pairs = simhash.bucket_links(filed["bucket"].to_numpy(), filed["fingerprint"].to_numpy().view(np.uint64),
                                 filed["own"].to_numpy(), 4)

    def groups(links):
        root = {v: v for v in np.array(signed).view(np.uint64).tolist()}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {v: find(v) for v in root}

    every = [(a, b) for a in set(values) for b in set(values) if a < b and (a ^ b).bit_count() <= 4]
    assert groups(every) == groups(pairs.tolist())
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_odd_documents(documents):
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(documents).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (10, 10)} <= found


def test_url_rules(spark, nothing):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/", "block"),
                                   ("b.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://A.Net/en/1?q", "https://www.a.net/de", "http://b.org/xy#z", "http://bb.org/xy", "http://net", None, "a.net/", "ftp://x.net/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "clash")], "page_id int, url string, host string")
    found = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect())
    assert found[:2] == [(0, "a.net", "/en/1", "a.net/en/", "block")] * 2
    assert [f[3] for f in found[2:]] == ["net/", "b.org/x", None, None, None, None, "net/"]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_chats_read_back_exactly(spark):
    # Made-up turns, with control strings of this and other templates in their texts.
    turns = [(1, 2, "assistant", "<|end|><^|<^^|<"), (1, 0, "user", "a"), (1, 1, "user", "|>b<|next|>"), (1, 3, "assistant", None),
             (2, None, None, "</s>[INST]"), (2, 5, "assistant", ""), (2, 5, "assistant", ""), (None, 0, "us<|er", "é\n")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    formatted = chat.format_chats(table)
    found = {r["conv_id"]: [(t["role"], t["text"]) for t in r["t"]] for r in
             formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    assert found == {1: [("user", "a"), ("user", "|>b<|next|>"), ("assistant", "<|end|><^|<^^|<"), ("assistant", "")],
                     2: [("", "</s>[INST]"), ("assistant", ""), ("assistant", "")], None: [("us<|er", "é\n")]}
    digests = {r["conv_id"]: r for r in chat.digest_chats(formatted).collect()}
    assert digests[1]["loss_chars"] == 15 and digests[2]["n_turns"] == 3
    assert formatted.where("conv_id = 1").first()["formatted"].count("<|start|>") == 2


def test_language_network_gradient_and_accuracy(spark, documents, nothing):
    model = language_id.ByteTagger.start(["a", "b"], 3, 0)
    for weights in ("inputs", "states"):
        setattr(model, weights, [w.astype(np.float64) for w in getattr(model, weights)])
    model.out, model.bias = model.out.astype(np.float64), model.bias.astype(np.float64)
    pieces, labels = np.array([[97, 98, 99, 0], [98, 98, 97, 97]], np.uint8), np.array([0, 1])
    _, grads = model.gradients(pieces, labels)
    for weight, grad, at in ((model.inputs[0], grads[0], (4, 98)), (model.states[1], grads[3], (7, 1)), (model.out, grads[4], (1, 2))):
        weight[at] += 1e-2
        up = model.gradients(pieces, labels)[0]
        weight[at] -= 2e-2
        down = model.gradients(pieces, labels)[0]
        weight[at] += 1e-2
        assert abs((up - down) / 2e-2 - grad[at]) < 1e-3
    texts = [(i, " ".join(random.Random(i).choices(("der die und nicht" if i % 2 else "le la et pas").split(), k=40)), "de" if i % 2 else "fr")
             for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    trained = language_id.train(language_id.training_pieces(table.where("doc_id < 100")), steps=60)
    held_out = table.where("doc_id >= 100")
    assert held_out.select("lang", language_id.predict(held_out, trained)["lang_pred"].alias("p")).where("lang != p").count() <= 2
    odd = {r["doc_id"]: r["p"] for r in documents.select("doc_id", language_id.predict(documents, trained).alias("p")).collect()}
    assert odd[1]["lang_pred"] == odd[2]["lang_pred"] == odd[3]["lang_pred"] == "und" and 0 <= odd[4]["score"] <= 1
    assert language_id.training_pieces(nothing) == []


def test_personal_data_and_learned_patterns(spark, nothing):
    kinds = lambda t: pii.strict_spans(t)
    assert kinds("a.b@c.de@f.gh x@y") == [("email", 0, 8)]
    assert kinds("1.2.3.4.5.6.7.8 256.1.1.1") == [("ip", 0, 7), ("ip", 8, 15)]
    assert kinds("4111 1111 1111 1111, +1 (555) 010-9999") == [("card", 0, 19), ("phone", 21, 38)]
    # Made-up numbers in two forms behind the same words.
    texts = [f"{words(20, i)} please call +1 (555) 010-{1000 + i} now" for i in range(30)] + ["please call 0555-0101234 soon", "due 0555-0101234", None, ""]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    patterns = pii.learn_patterns(table)
    assert patterns == {"please call": "phone"} and pii.learn_patterns(nothing) == {}
    found = {r["doc_id"]: r["m"] for r in table.select("doc_id", pii.mask_spans(F.col("text"), patterns).alias("m")).collect()}
    assert found[30] == "please call <phone> soon" and found[31] == texts[31] and found[32] is None and found[33] == ""


def test_rare_phrases_before_personal_data_are_learned_among_many_others(spark):
    # Made-up phone numbers: six behind the same words, the others behind words of their own.
    texts = [f"so ring me +1 (555) 010-{1000 + i} now" for i in range(6)] + ["ring me 0555-0101234"]
    texts += [f"a{i} b{i} +1 (555) 020-{1000 + i} ." for i in range(900)]
    # Often followed by a number, but far more often by other words.
    texts += [f"of the +1 (555) 030-{1000 + i}" for i in range(8)] + ["of the day of the week"] * 20
    texts += [f"hand it (+1 555 040-{1000 + i})" for i in range(8)] + ["hand it (over"] * 20
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert pii.learn_patterns(table) == {"ring me": "phone"}


def test_phrases_with_very_long_words_are_no_patterns(spark):
    # Made-up phone numbers behind a word of 50 letters that mostly other words follow.
    long_word = "x" * 50
    texts = [f"{long_word} no +1 (555) 010-{1000 + i}" for i in range(8)] + [f"{long_word} no thanks"] * 200
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert pii.pair_before(f"a {long_word} no 1", 55) is None and pii.pair_before("a\nb c d", 6) == "b c"
    assert pii.learn_patterns(table) == {}


def test_elias_fano_and_trie_scores(spark, documents):
    values = np.sort(np.random.default_rng(1).integers(0, 10 ** 9, 5000))
    stored = succinct.EliasFano(*succinct.unpack(np.frombuffer(succinct.pack([*vars(succinct.EliasFano.of(values)).values()]) + b"\n", np.uint8)))
    assert (stored[np.arange(5000)] == values).all()
    start, end = np.zeros(5000, np.int64), np.full(5000, 5000)
    assert (values[stored.find(values, start, end)] == values).all() and (stored.find(values[:9] * 0 - 1, start[:9], end[:9]) == -1).all()
    model = language_model.learn(documents, shard_rows=700)
    assert model.word_shards > 1 and model.gram_shards > 1
    rows = {r["doc_id"]: r["s"] for r in documents.select("doc_id", language_model.score(F.col("text"), model).alias("s")).collect()}
    assert rows[1]["n_tokens"] == 1 and rows[4]["n_known"] == 30_001 and rows[4]["score"] > rows[4]["base_score"]
    empty = language_model.learn(documents.limit(0))
    assert documents.select(language_model.score(F.col("text"), empty)["n_known"].alias("n")).agg(F.sum("n")).first()[0] == 0


def test_pairs_of_rare_words_are_learned_in_a_large_text(spark):
    documents = spark.createDataFrame([(1, "a " * 400_000), (2, "zig zag zog"), (3, "zig zag zog")], "doc_id long, text string")
    found = documents.where("doc_id = 2").select(language_model.score(F.col("text"), language_model.learn(documents)).alias("s")).first()["s"]
    assert found["score"] > found["base_score"] + 10


def test_only_triples_of_frequent_pairs_are_counted_and_none_that_repeats_is_missed():
    rng = np.random.default_rng(5)
    text, end = rng.zipf(1.3, 20_000) % 3000, 0
    known = {}
    for a, b in zip(text, text[1:]):
        if a != end:
            known[a, b] = known.get((a, b), 0) + 1
    kept = pd.DataFrame({"pair": [int(a) << 31 | int(b) for (a, b), n in known.items() if n > 1]})
    filters = [succinct.unpack(np.frombuffer(language_model._pair_filter(part.assign(shard=k))["data"][0] + b"\n", np.uint8))
               for k, part in kept.groupby(kept["pair"] % 3)]
    found = language_model._triples(text, end, filters, 3)
    got = {(p >> 31, p & (1 << 31) - 1, t): n for p, t, n in zip(found["pair"], found["third"], found["n"])}
    every = Counter((a, b, c) for a, b, c in zip(text.tolist(), text[1:].tolist(), text[2:].tolist()) if end not in (a, b))
    assert {t: n for t, n in got.items() if n > 1} == {t: n for t, n in every.items() if n > 1}
    assert len(got) < len(every) / 2


def test_benchmark_leaks(spark, documents):
    item, other = words(40, 4).split(), words(50, 99)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, other), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: [h["item_id"] for h in r["h"]] for r in
             documents.select("doc_id", decontaminate.search(documents, benchmark).alias("h")).collect()}
    assert {i for i, items in found.items() if items} == {7, 8} and found[7] == [1]
    assert decontaminate.common_subsequence(b"a b c d".split(), b"x b a c x d".split()) == 3
    assert documents.select(F.size(decontaminate.search(documents, benchmark.limit(0))).alias("n")).agg(F.max("n")).first()[0] == 0


def test_benchmark_item_held_by_many_documents(spark):
    rng = random.Random(8)
    items = [[f"w{i}x{j}" for j in range(20)] for i in range(100)]
    rare = [w for item in items[1:] for w in item]
    texts = []
    for i in range(90):
        around = [rng.choice(rare) if rng.random() < 0.3 else f"other{rng.randrange(10 ** 6)}" for _ in range(120)]
        texts.append(" ".join(around[:20 + i] + items[0] * (i % 3 == 0) + around[20 + i:]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    hits = table.select("doc_id", decontaminate.search(table, benchmark).alias("h")).where("exists(h, x -> x.item_id = 0)")
    assert sorted(r["doc_id"] for r in hits.collect()) == list(range(0, 90, 3))


def test_source_mix(spark, documents, nothing):
    assert mixing.targets([10, 10, 100], [1, 2, 3]) == [22.5, 30.0, 67.5]
    rows = mixing.mix(documents).collect()
    assert len(rows) == 11 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 200
    assert sorted(map(tuple, mixing.mix(documents).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mixing.mix(nothing).count() == 0 and mixing.mix(documents.where("doc_id < 3")).count() == 2


@pytest.mark.parametrize("first", [0, 10 ** 9, 10 ** 15])
def test_mix_points_spread_evenly_however_late_the_slot(first):
    points = np.sort(mixing.golden_points(np.arange(first, first + 10_000)))
    assert np.diff(np.r_[points, points[0] + 1]).max() < 3 / 10_000
