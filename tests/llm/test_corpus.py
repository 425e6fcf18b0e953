"""Corpus operators against brute force, round trips and held-out accuracy.

The texts, credentials and conversations below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orgregistry.llm import (bpe, chat_format, decontamination, jobs, language, line_dedup, near_dedup, nearest,
                             secret_scan, sharding, token_counts)
from orgregistry.llm.byte_level import read_vocabulary_file

VOCABULARY = jobs.vocabulary_file()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
ODD = [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, None), (2, "", "en", "a", 0, None),
       (None, "no id here", None, "b", 10, "y"), (5, "!!! 123", "de", None, 7, "z"), (6, "word " * 30_000, "en", "a", 1, "z")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def _words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_shards_are_even_and_ignore_partitioning(docs, odd):
    plan = sharding.assign_shards(docs, 24).toPandas()
    by_shard = plan.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(plan) == docs.count() and by_shard["count"].max() - by_shard["count"].min() <= 1
    assert (by_shard["min"] == 0).all() and (by_shard["max"] + 1 == by_shard["nunique"]).all()
    again = sharding.assign_shards(docs.repartition(5), 24)
    assert again.exceptAll(sharding.assign_shards(docs, 24)).isEmpty()
    assert sorted(r["size"] for r in sharding.assign_shards(odd, 3).collect())[:4] == [8, 8, 8, 15]
    assert sharding.assign_shards(odd.limit(0), 3).isEmpty()


@pytest.mark.parametrize("total", [1, 2, 5, 97, 1000])
def test_permutation_is_complete(spark, total):
    rows = spark.range(total).select(F.col("id"), F.lit(total).cast("long").alias("n"))
    assert sorted(r["position"] for r in sharding.permute_rows(rows, "id", "n", 7).collect()) == list(range(total))


def test_tokens_equal_the_tokenizer_library():
    rng, library = random.Random(1), Tokenizer.from_file(VOCABULARY)
    text = read_vocabulary_file(VOCABULARY)
    encoder, counter = bpe.PrefixEncoder(text), token_counts.TokenCounter(text, chunk=60, overlap=8)
    parts = [*"aaabbe thhe '!.,  \n\t\r\x1c\x85\xa0\u3000\u00e9\u6f22\uff11\U0001f600\u0301", "<|endoftext|>", "'re", " the", "ing", "<|endof"]
    for _ in range(2000):
        said = "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 40, 200])))
        expected = library.encode(said, add_special_tokens=False).ids
        assert encoder.encode(said) == expected and encoder.decode(expected) == said
        assert counter.count(said) == len(expected)


def test_token_columns_on_odd_rows(spark, odd):
    rows = odd.select("text", token_counts.token_count(spark, "text", VOCABULARY).alias("n"),
                      bpe.bpe_encode(spark, "text", VOCABULARY).alias("ids")).withColumn(
        "back", bpe.bpe_decode(spark, "ids", VOCABULARY)).collect()
    assert all(len(r["ids"]) == r["n"] and r["back"] == (r["text"] or "") for r in rows)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(2)
    items = [(i, _sentence(rng, n)) for i, n in enumerate([25, 12, 4, 1])] + [(9, None), (10, "..."), (11, "the the " * 6)]
    said = [items[0][1], "x " + items[1][1].upper() + " y", items[2][1] + " " + items[3][1], None, "", "the " * 30,
            _sentence(rng, 50), items[0][1].replace(" ", " - ", 3), " ".join(items[0][1].split()[:9])]
    docs = spark.createDataFrame([(i % 8, t, "kept") for i, t in enumerate(said + said[:2])], "doc_id long, text string, items string")
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        for s in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[s:s + 10]), set()).add(str(item))

    def expected(text):
        words, hit, named = _words(text), set(), set()
        for window, owners in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    named |= owners
        return len(words), len(hit), sorted(named)

    rows = found.collect()
    assert len(rows) == docs.count()
    assert all((r["n_words"], r["n_hit"], r["items"]) == expected(r["text"]) for r in rows)


def test_near_phrases(spark):
    docs = spark.createDataFrame([("one two three four five six seven eight nine zero ten",)], "text string")
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    phrases, texts = decontamination.phrases_of(items, "item_id", "text"), decontamination.read_texts(docs, "text")
    anchors = decontamination.rarest_words(texts, phrases.select("phrase_id", "phrase"))
    index = decontamination.build_index(texts, anchors)
    assert decontamination.find_phrases(index, anchors).isEmpty()
    assert not decontamination.find_phrases(index, anchors, near_share=0.9).isEmpty()


def test_secrets_equal_plain_patterns(spark, odd):
    said = ["\U0001f600 password = 'abcd1234' token:short", "x" * 9 + "AKIA" + "Z9" * 8 + " secret: token = abcdefghij",
            " ".join(["0123456789abcdef" * 2] * 600), "Secret=" + "0a" * 20, "API_KEY: \"q/w+e.r_t-y=\"", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(said)], "doc_id long, text string")
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in secret_scan.find_secrets(docs, [0.0] * 128 ** 2).collect():
        text = row["text"] or ""
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        kinds = ["assign", "access", "hex"]
        assert [tuple(s) for s in row["secrets"]] == [(s, kinds[k], e) for s, k, e in sorted(expected)]


def test_character_models_tell_random_from_ordinary(docs):
    samples = secret_scan.labelled_samples(docs, "text", 50)
    learned = samples.where(F.pmod(F.hash("value"), F.lit(2)) == 0)
    ratios = secret_scan.train_character_models(learned, "value", "random")
    held = samples.where((F.pmod(F.hash("value"), F.lit(2)) == 1) & (F.length("value") >= 20))
    right = (secret_scan.randomness(F.col("value"), ratios) >= secret_scan.THRESHOLD) == F.col("random")
    assert held.agg(F.avg(right.cast("int"))).first()[0] > 0.99


def test_conversations_read_back(spark):
    rng = random.Random(3)
    parts = ["</s>", "[INST]", " [/INST]", "[", "<", "\\", "/s>", "%0A", "\n", "\u00e9", "\U0001f600", "[\\INST]"]
    rows = [(c or None, t, rng.choice(["user", "assistant", None, "odd[INST]\n%"]),
             rng.choice([None, "".join(rng.choices(parts, k=6))])) for c in range(60) for t in range(rng.randint(1, 5))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(turns.repartition(3)).collect()}
    for conv in {r[0] for r in rows}:
        said = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert chat_format.read_turns(found[conv]["formatted"]) == said
        assert chat_format.read_loss_texts(found[conv]["formatted"], found[conv]["loss"]) == [
            text for role, text in said if role == "assistant"]
    assert chat_format.format_conversations(turns.limit(0)).isEmpty()


def test_language_accuracy_and_gradients(docs, odd):
    held = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    network = language.train_language_network(docs.where(~held))
    found = docs.where(held).select("lang", language.language_of("text", network).alias("f"))
    assert found.agg(F.avg((F.col("f.lang") == F.col("lang")).cast("int"))).first()[0] > 0.97
    undetermined = odd.select(language.language_of("text", network)["lang"].alias("l")).where("l = 'und'").count()
    assert undetermined == 4
    words, labels = [b"hello", b"abc", b"x"], np.array([0, 1, 1])
    gradients = network.gradients(words, labels)

    def loss():
        shares, _, inside, *_ = network._run(words)
        return -(np.log(shares[:, np.arange(3), labels]) * inside).sum() / inside.sum()

    for name, place in (("rec_f", (3, 5)), ("rec_b", (2, 40)), ("in_b", (ord("b"), 40)), ("out", (3, 1))):
        weights = network.weights[name].astype(np.float64)
        network.weights[name] = weights
        weights[place] += 1e-2
        above = loss()
        weights[place] -= 2e-2
        assert abs((above - loss()) / 2e-2 - gradients[name][place]) < 1e-3
        weights[place] += 1e-2


def test_digits_are_no_letters(spark):
    network = language.train_language_network(spark.createDataFrame([("ein Haus", "de"), ("a house", "en")], "text string, lang string"))
    found = spark.createDataFrame([("100² ½ Ⅷ",), ("x²",)], "text string").select(language.language_of("text", network)["lang"].alias("l"))
    assert [r.l == "und" for r in found.collect()] == [True, False]


def test_copies_take_one_place_of_the_language_sample(spark):
    docs = spark.createDataFrame([(f"text {i}", "en") for i in range(5) for _ in range(4)], "text string, lang string")
    assert language.sample_keys(docs, "text", "lang", 4).count() == 4


def test_boilerplate_lines(spark, odd):
    rng = random.Random(4)
    rows = [(i, f"{_sentence(rng, 20)}\nAll rights reserved\nfew sites {i % 9}", f"site{i % 12}") for i in range(48)]
    copies = [(100 + i, "a copied page\nwith two lines", f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(docs).collect()}
    assert all(found[i]["text"] == text.replace("\nAll rights reserved", "") for i, text, _ in rows)
    assert all(found[i]["text"] == text for i, text, _ in copies)
    assert line_dedup.remove_boilerplate(odd).count() == len(ODD)


def test_short_pages_lose_long_boilerplate(spark):
    shared = "All rights reserved by the owners of this page and of all pages beside it"
    docs = spark.createDataFrame([(i, f"own {i}\n{shared}", f"site{i}") for i in range(12)], "doc_id long, text string, source string")
    assert {r["text"] for r in line_dedup.remove_boilerplate(docs).collect()} == {f"own {i}" for i in range(12)}


def test_common_sentences_are_no_boilerplate(spark):
    rng = random.Random(11)
    rows = [(i, _sentence(rng, 9) + "\nIt is." * (i < 24) + "\nAll rights reserved" * (i % 49 == 0), f"site{i % 12}")
            for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = line_dedup.remove_boilerplate(docs).where("removed_lines > 0 or text like '%It is.'")
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {
        i: text.replace("\nAll rights reserved", "") for i, text, _ in rows if i < 24 or i % 49 == 0}


def test_near_duplicates(spark, odd):
    rng = random.Random(5)
    rows = []
    for group in range(30):
        words = _sentence(rng, 200).split()
        for copy in range(4):
            changed = list(words)
            changed[copy * 40 + 10] = f"edit{copy}"
            rows.append((group * 10 + copy, " ".join(changed)))
    docs = spark.createDataFrame(rows + [(900, rows[0][1])], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert all(classes[i] == i - i % 10 for i, _ in rows) and classes[900] == 0
    assert near_dedup.near_duplicate_classes(odd).count() == len(ODD)


def test_chains_of_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(7), []
    for _ in range(12):
        words = _sentence(rng, 200).split()
        for _ in range(12):  # each text is close to the one before, not to those further back
            for at in rng.sample(range(200), 3):
                words[at] = f"edit{len(texts)}x{at}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    expected = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if len(one & sets[b]) >= 0.8 * len(one | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if e == high else e for e in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_repeated_passages_are_candidates():
    rng = random.Random(10)
    passages = [_sentence(rng, 200) for _ in range(40)]
    once, often = (near_dedup._band_hashes(pa.array(t)).to_pylist() for t in (passages, [" ".join([p] * 20) for p in passages]))
    assert all({*a} & {*b} for a, b in zip(once, often))


@pytest.mark.parametrize("hashes, kind", [(near_dedup._band_hashes, pa.int64()), (near_dedup._shingle_sets, pa.int32())])
def test_hashing_takes_little_memory_beside_the_texts(hashes, kind):
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(300)) for i in range(1, 3001)])
    tracemalloc.start()
    near_dedup._per_slice(hashes, pa.list_(kind))(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes


def test_near_duplicates_within_one_template(spark):
    rng, texts = random.Random(9), []
    template = _sentence(rng, 441)
    for _ in range(150):  # pages of a pair are similar to 0.81, all others to 0.79
        both = _sentence(rng, 8)
        texts.append([f"{template} {both} {_sentence(rng, 51)}" for _ in range(2)])
    rows = [(i + 150 * copy, text) for i, pair in enumerate(texts) for copy, text in enumerate(pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found == {i: i % 150 for i in range(300)}


def test_large_parts_are_met_as_a_whole(spark):
    rng = random.Random(11)
    words = _sentence(rng, 200).split()
    texts = [" ".join([*words[:i], f"edit{i}", *words[i + 1:]]) for i in range(200)]  # near copies, one part
    texts += [" ".join([*words[:120], *_sentence(rng, 80).split()]), " ".join([*words[:190], *_sentence(rng, 10).split()])]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = spark.createDataFrame([(i, 0 if i < 200 else i, 7) for i in range(202)], "id long, root long, band long")
    met = near_dedup._across_parts(near_dedup._with_partners(rows, "band"), "band", docs, 0.8).collect()
    # The first text beside the part shares too little with all of it, so it meets none of its members.
    assert {(r.a, r.b) for r in met} == {(i, 201) for i in range(201)}


def test_excerpts_do_not_meet_the_members_of_a_large_part(spark):
    # Made-up texts: forty near copies, two excerpts of half their length and one more near copy.
    page = [f"word{n}" for n in range(100)]
    texts = {n: " ".join([*page, f"end{n}"]) for n in range(40)}
    texts |= {50: " ".join(page[:50]), 51: " ".join(page[50:]), 52: " ".join(page[2:])}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    beside = docs.where("id >= 50").selectExpr("id as one", "0L as root")
    members = docs.where("id < 40").selectExpr("id", "0L as root")
    met = near_dedup._members_in_reach(beside, members, docs, 0.8).collect()
    assert sorted(map(tuple, met)) == [(52, n) for n in range(40)]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:2000] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("id") % 100 == 0, 20).toPandas()
    hits = 0
    for query in range(0, 3000, 100):
        scores = np.round(vectors @ vectors[query], 9)
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len({*expected} & {*found[found["query_id"] == query]["vec_id"]})
    assert len(found) == 600 and hits >= 0.9 * 600


def test_nearest_neighbours_over_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 32)
    vectors = np.random.default_rng(8).normal(size=(16_000, 64))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(16_000), "embedding": list(vectors)}))
    found = nearest.nearest_neighbours(table, F.col("id") % 100 == 0, 20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({*np.argsort(-scores)[:20]} & {*own["vec_id"]})
    assert len(found) == 160 * 20 and hits >= 0.9 * len(found)


def test_pipeline_on_odd_rows(spark, odd, sf001):
    done = odd.drop("size")
    for _, stage in corpus_pipeline.STAGES:
        done = stage(spark, done, sf001)
    assert {r["doc_id"] for r in done.collect()} == {None, 6}
    assert os.path.basename(VOCABULARY).endswith(".json")


def test_pipeline_keeps_columns_of_any_name(spark, sf001):
    rng = random.Random(12)
    texts = [_sentence(rng, 40) for _ in range(4)]
    rows = [(i, text, "en", "a", len(text), f"mine {i}") for i, text in enumerate([*texts, texts[0]])]
    rows += [(3, "a " + texts[3], "en", "a", 1, "mine 5")]  # one id, two texts
    names = ("items", "n_hit", "_text", "_found", "_lines", "removed_lines")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, mine string")
    docs = docs.select("*", *[F.col("mine").alias(name) for name in names]).drop("mine")
    done = docs
    for _, stage in corpus_pipeline.STAGES:
        done = stage(spark, done, sf001)
    assert done.columns == [*docs.columns, "token_ids"]
    found = {r.doc_id: r for r in done.collect()}
    assert found.keys() == {0, 1, 2, 3} and found[3].text == min(texts[3], "a " + texts[3])
    assert all(r[name] == r["items"] for r in found.values() for name in names)
    assert [found[i]["items"] for i in range(3)] == ["mine 0", "mine 1", "mine 2"]
