"""The training-data operations on small rows, against brute force. All texts, credentials and
identifiers here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from recurra.llm import bpe, decontamination, licenses, near_duplicates, personal_data, quality_classifier, secrets, token_files, vector_search
from recurra.llm.pretokens import pretokens
from recurra.llm.spans import text_blocks
from recurra.llm.tables import read_table, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def rows():
    """Texts with shared passages, exact and near copies, odd spacing, nulls and a long text."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéßж") for _ in range(rng.randrange(1, 8))) for _ in range(400)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    passage, texts = prose(50), []
    for i in range(60):
        body = prose(rng.randrange(0, 120))
        texts.append(" ".join(body + passage * (i % 3 == 0) + prose(20)))
    base = prose(150)
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 150, 15)] + [texts[1]] * 4
    texts += [None, "", " \n ", "one", "one", "Two words", "a\tb  c\nd e", "it's 'twas we'll <|endoftext|>", " ".join(prose(30_000)), "x" * 50_000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with extra columns whose names clash with those the operations use."""
    return spark.createDataFrame([(i, t, "n", None) for i, t in rows], "doc_id long, text string, n_words string, ids string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words_of(text):
    return (text or "").encode().split()


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for i, text in rows:
        w = words_of(text and re.sub("[A-Z]", lambda m: m.group().lower(), text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:      # enough rounds for any chain
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_near_duplicates_among_texts_on_one_template(spark):
    """Texts that share a template are 0.71 alike; made-up partners of a few of them reach 0.77."""
    rng = random.Random(7)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template = own(174)
    texts = [template + own(34) for _ in range(3_000)]
    texts += [text[:-27] + own(27) for text in texts[:80]]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.where("not kept").collect()} == {3_000 + i: i for i in range(80)}


def test_bpe_round_trip(docs, rows, nothing):
    ranks = bpe.read_ranks(tokenizer_file(RANKS))
    encoding = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (list(r.ids), bytes(r.decoded)) for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert got == {i: (encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows}
    assert bpe.encode(nothing, ranks).count() == 0


def test_bpe_of_repeated_rows_in_many_chunks(docs, rows, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(bpe, "PIECE_BYTES", 3_000)
    ranks = bpe.read_ranks(tokenizer_file(RANKS))
    encoding = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r.doc_id, tuple(r.ids)) for r in bpe.encode(docs.unionAll(docs), ranks).collect())
    assert got == {(i, tuple(encoding.encode_ordinary(t or ""))): 2 for i, t in rows}


def test_split_matches_the_pattern():
    import regex
    rng, pattern = random.Random(1), regex.compile(bpe.PATTERN)
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "é", "１", "9", "!", "a", "Z", " ", " ", "\x1c", "n't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5000)]
    for row, data, bounds in text_blocks(pa.array(texts)):
        starts, ranges = pretokens(data, bounds)
        for i in range(len(bounds) - 1):
            assert [data[starts[k]:starts[k + 1]].tobytes().decode() for k in range(ranges[i], ranges[i + 1])] == pattern.findall(texts[row + i])


def test_token_files(spark, docs, rows, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path)
    tokens = token_files.read_token_files(spark, f"{scratch}/tokens")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want, start = {}, 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        want[i], start = (start, ids), start + len(ids)
    starts = {r.doc_id: r.start for r in token_files.token_starts(tokens).collect()}
    assert {r.doc_id: (starts[r.doc_id], list(r.ids)) for r in tokens.collect()} == want


def test_licenses(spark):
    texts = ["Under the MIT license; CC-BY-NC! cc by nc", "SPDX-License-Identifier: GPL-3.0-only", "Apache License, Version 2.0", "nothing", "", None,
             "GNU General Public License, version 3"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(df).collect()}
    assert got == {0: (10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit"), 1: (7, 0, None, None, "", "gpl-3"), 2: (5, 1, 0, 0, "apache-2", "apache-2"),
                   3: (1, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""), 5: (0, 0, None, None, "", ""), 6: (6, 0, None, None, "", "gpl-3")}


def spelled_out(pattern):
    """All strings that a pattern of plain letters, choices and optional groups matches."""
    def expand(items):
        out = [""]
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                more = [chr(value)]
            elif name == "IN":
                more = [chr(c) for _, c in value]
            elif name == "BRANCH":
                more = [x for branch in value[1] for x in expand(branch)]
            elif name == "SUBPATTERN":
                more = expand(value[-1])
            else:
                assert name == "MAX_REPEAT" and value[:2] == (0, 1)
                more = ["", *expand(value[2])]
            out = [a + b for a in out for b in more]
        return out
    return expand(re._parser.parse(pattern))


def test_every_license_in_every_form(spark):
    forms = ("SPDX-License-Identifier: {}", "Licensed under the terms of the {}", "see the {}", "{}")
    cases = [(label, form.format(words)) for label, _, spdx, name in licenses.LICENSES for form in forms
             for words in spelled_out((spdx if form == forms[0] else name).replace("[123]", "(?:1|2|3)").replace("[1-4]", "(?:1|4)"))]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(df).collect()}
    assert [(case, got[i]) for i, case in enumerate(cases) if case[0] not in got[i]] == []


def test_personal_data():
    text = "x@y.example 10.0.0.1 300.1.1.1, 4111 1111 1111 1111 +1 (456) 555-0186"
    assert personal_data.joined(personal_data.plain_spans(text)) == "email:0:11,ip:12:20,card:32:51,phone:52:69"
    hidden = "write to jane [at] site (dot) example or аnna@site.example"
    found = personal_data.disguised_spans(hidden, personal_data.plain_spans(hidden))
    assert "jane [at] site (dot) example" in {hidden[a:b] for a, _, b in found}
    assert personal_data.plain_spans("a" * 200_000 + "1" * 200_000) == [] == personal_data.plain_spans("")


def test_every_disguise_of_personal_data():
    """Identifiers made up for the test, each hidden in its own way between other words."""
    hidden = {"email": ["jane at site.example", "jane dot doe at site dot com", "jane dot m dot doe [at] site dot com", "jane_doe (at) site.example", "jane at site [dot] example",
                        "jean point dupont arobase site point fr", "jane at mail.site dot com"],
              "phone": ["plus four nine one five one two three four five six seven", "Plus-four-nine-one-five-one-two-three-four-five-six", "+49 dot 151 dot 2345678"],
              "ip": ["10 dot 0 dot 0 dot 1", "one nine two dot one six eight dot zero dot one", "192 punto 168 punto 0 punto 1"]}
    for kind, forms in hidden.items():
        for form in forms:
            text = f"Note: {form}, as said"
            assert personal_data.joined(personal_data.disguised_spans(text, personal_data.plain_spans(text))) == f"{kind}:6:{6 + len(form)}"
    for text in ("See more at site.example today", "an error at setup.py line 3", "Visit us at shop.com", "one plus two plus three", "3 dot 5 dot 7", "jane@site.example dot then"):
        assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []


def test_benchmark_items(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew a strange potion in the old tower."
    edited = item.replace("quick", "quack").upper()
    df = spark.createDataFrame([(1, f"Before.  {item}\nAfter."), (2, f"x {edited} y"), (3, item[:40]), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.distance, r.start, r.end) for r in decontamination.find_benchmark_items(df, items).collect()}
    assert got == {1: (7, 0, 9, 9 + len(item)), 2: (7, 1, 2, 2 + len(item))}


def test_secrets(spark):
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f"some words then token = \"{value(i)}\" and more" if i % 2 else f"plain words of file{i}-backup-archive2024 and more" for i in range(200)] + [None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanner = secrets.fit_scanner(df, tokenizer_file(RANKS))
    assert {r.doc_id for r in secrets.scan_secrets(df, scanner).collect()} == set(range(1, 200, 2))
    masked = secrets.mask_secrets(df, scanner)
    assert masked.schema == df.schema and masked.where("text like '%[secret]%'").count() == 100


def test_secrets_within_longer_runs(spark):
    """Credentials made up for the test, written without a space, in addresses or without digits."""
    key, code = "AKIA" + "ABCD1234EFGH5678", "ghp_" + "a1B2" * 9
    held = {"password:hunter2hunter2": "hunter2hunter2", f"api_key:{key}": key, f"https://{code}@github.example/x": code, "password = \"CorrectHorseBattery\"": "CorrectHorseBattery",
            "db://jane:hunter2hunter2@site.example/x": "hunter2hunter2", f"see https://site.example/?token={code}&page=1": code}
    for text, secret in held.items():
        assert [text[a:b] for a, b, before in secrets.candidates(text) if secrets.signature_label(text[a:b], before)] == [secret]
    pair = f"{key}:wJalrXUtnFEMIK7MDENGbPxRfiCY"
    assert [secrets.signature_label(pair[a:b], before) for a, b, before in secrets.candidates(pair)] == [1, 1]
    for text in ("author: Margaretson", "tokenizer: sentencepiece", "x" * 200_000):
        assert not list(secrets.candidates(text))
    texts = [t for t in held for _ in range(20)] + [f"plain words of file{i}-backup-archive2024 and more" for i in range(100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: texts[r.doc_id][r.start:r.end] for r in secrets.scan_secrets(df, secrets.fit_scanner(df, tokenizer_file(RANKS))).collect()}
    assert found == {i: held[t] for i, t in enumerate(texts) if t in held}


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = quality_classifier.quality_scores_job(spark, folder).where("held_out").join(read_table(spark, folder, "labels").where("quality is not null"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scores]) > 0.97


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:160] = x[100]     # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, found in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -np.round(scores, 9)))[:20].tolist()) & set(found))
    assert len(got) == 30 and all(len(f) == 20 for f in got.values()) and hits >= 0.9 * 600


def test_nearest_vectors_beside_a_very_long_one(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 100
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(df, df.where("vec_id % 60 = 0")).collect()}
    best = {(q, int(i)) for q in range(0, 6000, 60) for i in np.argsort(-np.where(np.arange(6000) == q, -np.inf, x @ x[q]))[:20]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)
