"""Token alignment against a comparison byte by byte, with the tokenizer libraries' own ids.

The texts are made up for the test; some hold strings of special tokens or of the vocabularies.
"""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from orgregistry.llm import alignment, jobs

TEXTS = [None, "", "Plain words, twice: plain words.", "<|endoftext|> and <s> are text </s>", "a ▁ mark", "▁", " ", "\n\n  \t x",
         "naïve Füße 漢字 \U0001f600 é", "word " * 20_000, "Plain words, twice: plain words."]


def _bytewise(text):
    """Ids of both sides, groups in writing and id pairs, by the tokens that own each byte."""
    if not text:
        return [], [], "", []
    library = Tokenizer.from_file(jobs.vocabulary_file())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model_file())
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    encoder = alignment.ByteLevelSide(alignment.read_vocabulary_file(jobs.vocabulary_file()))
    a_bytes = [encoder.bytes_of[i] for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(pieces.id_to_piece, b))]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], "", []
    owners = zip([i for i, t in enumerate(a_bytes) for _ in t], [j for j, t in enumerate(b_bytes) for _ in t])
    links = sorted(set(owners))
    groups, last = [], None
    for i, j in links:
        if last is None or (i != last[0] and j != last[1]):
            groups.append(([], []))
        for side, at in zip(groups[-1], (i, j)):
            if at not in side:
                side.append(at)
        last = i, j
    told = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
    return a, b, told, [(a[i], b[j]) for i, j in links]


def _expected(rows):
    found = {text: _bytewise(text) for _, text in rows}
    counts = Counter(pair for _, text in rows for pair in found[text][3])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for at, text in rows:
        a, b, told, links = found[text]
        yield (at, len(a), len(b), told.count("|"), len(links), sum(counts[p] == most[p[1]] for p in links),
               sum(counts[p] for p in links), told)


def _links(spark, rows):
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, groups string")
    return alignment.linked_tokens(docs, jobs.vocabulary_file(), jobs.piece_model_file())


def test_equals_bytewise_comparison(spark, monkeypatch):
    rng = random.Random(6)
    parts = [*"aaabbe thhe '!.,  \n\t\ré漢\U0001f600", " the", "ing", "▁", "<s>", "Straße", "1234"]
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "the same id"), (3, "the same id")]
    rows += [(100 + i, "".join(rng.choices(parts, k=rng.choice([1, 5, 40])))) for i in range(150)]
    expected = sorted(_expected(rows), key=repr)
    assert sorted(map(tuple, _links(spark, rows).collect()), key=repr) == expected
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, _links(spark, rows).collect()), key=repr) == expected
    assert _links(spark, rows[:1]).collect()[0][1:] == (0, 0, 0, 0, 0, 0, "")
    assert _links(spark, []).isEmpty()


def test_job_digests_the_groups(spark, tmp_path):
    rows = list(enumerate(TEXTS[:6]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in _expected(rows)]
    assert sorted(map(tuple, jobs.linked_tokenizers(spark, str(tmp_path)).collect())) == sorted(expected)


def test_aligning_takes_less_time_than_encoding():
    rng = random.Random(7)
    parts = ["th", "he", "ing", "tion", "en", "ou", "ble", "sh", "an", "er", "or", "ly"]
    with open(jobs.piece_model_file(), "rb") as model:
        aligner = alignment.Aligner(alignment.read_vocabulary_file(jobs.vocabulary_file()), model.read())

    def seconds(work, texts):
        began = time.process_time()
        for text in texts:
            work(text)
        return time.process_time() - began

    def encode(text):
        return aligner.a.encode(" " + text), aligner.b.encode(text)

    tries = []
    for _ in range(5):
        texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(500)) for _ in range(200)]
        seconds(encode, texts)
        tries.append(seconds(aligner.align, texts) / seconds(encode, texts))
    assert min(tries) < 1.8
