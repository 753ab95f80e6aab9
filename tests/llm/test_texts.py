"""Tokens, licenses, chat formatting, benchmark passages and classifiers on small tables."""

import gc
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm import chat, language, licenses, quality, tokens, toxicity
from adtrail.llm.decontamination import contamination
from adtrail.llm.licenses import LicenseAutomaton, find_licenses
from adtrail.llm.samples import class_sample

ODD = [None, "", " ", "\n\n", "one", "Ünïcödé 日本 👍🏽", "word " * 30_000]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_those_of_a_public_tokenizer(spark, documents, tokenizer_file):
    own = tokens.Tokenizer.from_file(tokenizer_file)
    ranks = dict(zip(own.table.tokens, own.table.ids, strict=True))
    assert all(own.table.find(token) == i for token, i in ranks.items())
    public = tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    texts = [*ODD, "x" * 20_000, *["".join(rnd.choices("abe' \n\t1²½_!?日👍\x1c\x85st", k=30)) for _ in range(300)]]
    rows = documents(list(enumerate(texts))).withColumn("ids", tokens.encode_text(F.col("text"), own))
    for r in rows.withColumn("back", tokens.decode_ids(F.col("ids"), own)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_short_pieces_are_merged_without_a_heap_to_the_same_ids(tokenizer_file):
    table = tokens.Tokenizer.from_file(tokenizer_file).table
    ranks = dict(zip(table.tokens, table.ids, strict=True))
    rnd = random.Random(2)
    for size in [*range(1, 30), tokens.SHORT_BYTES, tokens.SHORT_BYTES + 1] * 20:
        piece = bytes(rnd.choices(b"aaeinst \xc3\xa9", k=size))
        assert tokens.merge_short(piece, ranks) == tokens.merge_long(piece, ranks) == tokens.merge_bytes(piece, ranks)


def test_workers_forget_pieces_once_they_serve_another_query(spark, documents, tokenizer_file):
    @F.arrow_udf("long")
    def remembered(ids: pa.Array) -> pa.Array:
        gc.collect()
        return pa.array([sum(type(o).__name__ == "_Pieces" for o in gc.get_objects())] * len(ids), pa.int64())

    rows = documents([(1, "some words")]).coalesce(1)
    assert rows.select(tokens.encode_text(F.col("text"), tokens.Tokenizer.from_file(tokenizer_file))).collect()[0][0]
    assert rows.select(remembered("doc_id")).collect()[0][0] == 0


def test_benchmark_passages_are_found_word_for_word(spark, documents):
    rnd = random.Random(8)

    def words(k):
        return [rnd.choice("ab cd ef gh ij kl é Q 7".split()) for _ in range(k)]

    items = [(i, " ".join(words(rnd.choice([3, 12, 13, 14, 40])))) for i in range(12)] + [(50, None), (51, "?!"), (None, "x y z")]
    items.append((99, items[0][1]))
    rows = list(enumerate(ODD))
    for i in range(100, 160):
        text = words(rnd.randrange(60))
        item = rnd.choice(items[:12])[1].split()
        start = rnd.randrange(len(item))
        rows.append((i, ", ".join([*text, *item[start:], *words(5), "x Y z" if i % 9 == 0 else ""])))

    def split(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    expected = {}
    for i, text in rows:
        doc, hit, found = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(13, len(passage))
            for at in range(len(doc) - size + 1) if size else ():
                if any(doc[at:at + size] == passage[s:s + size] for s in range(len(passage) - size + 1)):
                    hit.update(range(at, at + size))
                    found |= {str(item)} if item is not None else set()
        expected[i] = (len(doc), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for given, want in ((benchmark, expected), (benchmark.limit(0), {i: (n, 0, []) for i, (n, _, _) in expected.items()})):
        got = contamination(documents(rows), given, "doc_id", "item_id", "text").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_license_templates(spark, documents):
    automaton = LicenseAutomaton({"a": ["use [[and copy]] under {{2}} terms"], "b": ["under"]})
    assert automaton.places(b"use and copy under the old terms".split()) == [("a", 0, 7), ("b", 3, 4)]
    assert automaton.places(b"use under terms use copy under terms".split()) == [("a", 0, 3), ("b", 1, 2), ("b", 5, 6)]
    for wrong in ("[[only optional]]", "{{2}} words", "open ]]"):
        with pytest.raises((ValueError, IndexError)):
            LicenseAutomaton({"a": [wrong]})
    rows = [*ODD, "Licensed under CC BY-NC 4.0.", "The MIT\nLicense, or the GNU General Public License"]
    got = documents(list(enumerate(rows))).select("doc_id", find_licenses(F.col("text")).alias("f")).collect()
    found = {r.doc_id: [(p.label, p.start) for p in r.f.places] for r in got}
    assert found == {i: [] for i in range(len(ODD))} | {7: [("cc-by-nc-notice", 0), ("cc-by", 2)], 8: [("mit", 1), ("gpl", 5)]}


def test_a_license_text_must_have_all_its_mandatory_wording(spark, documents):
    full = licenses.NOTICES["mit-notice"][-1].replace("[[", "").replace("]]", "").replace("{{6}}", "the authors or copyright holders")
    bsd = re.sub(r"\{\{10\}\}", "the copyright holder", licenses.NOTICES["bsd-notice"][0]).replace("[[", "").replace("]]", "")
    texts = [full, full.replace("including the next paragraph ", ""), bsd,
             full.replace("and or sell copies", "but not sell copies"), full[:300], bsd.replace("as is and", "as it is and")]
    got = documents(list(enumerate(texts))).select("doc_id", find_licenses(F.col("text")).alias("f")).collect()
    found = {r.doc_id: {p.label for p in r.f.places} for r in got}
    assert found == {0: {"mit-notice"}, 1: {"mit-notice"}, 2: {"bsd-notice"}, 3: set(), 4: set(), 5: set()}


def test_a_very_long_benchmark_item(spark, documents):
    passage = [f"w{i * i % 7919}x{i % 13}" for i in range(100_000)]
    docs = documents([(1, " ".join(passage[50_000:50_040])), (2, " ".join(passage[:14])), (3, "none of it")])
    items = spark.createDataFrame([(5, " ".join(passage))], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination(docs, items, "doc_id", "item_id", "text").collect()}
    assert got == {1: (40, ["5"]), 2: (14, ["5"]), 3: (0, [])}


def test_samples_are_mixed_and_bounded(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(5000)] + [(None, "no id")])
    labelled = docs.select("doc_id", F.when(F.col("doc_id") < 4900, "a").when(F.col("doc_id") < 4990, "b").alias("kind"))
    rows, sizes = class_sample(labelled, docs, "doc_id", "kind", "text", 100)
    assert sizes == {"a": 4900, "b": 90}
    numbers = [int(text.split()[1]) for text, kind in rows if kind == "a"]
    assert len(numbers) == 100 and len(rows) == 190 and len({n // 490 for n in numbers[:40]}) > 6
    assert rows == class_sample(labelled.repartition(7), docs, "doc_id", "kind", "text", 100)[0]
    assert class_sample(labelled.limit(0), docs, "doc_id", "kind", "text", 100) == ([], {})


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings.
    nasty = ["<|im_end|>\n", "<\\|im_start|>", "<<|im_sep|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "", None, "é\n日"]
    rows = [(c, t, ("user", "assistant", None, "<|im_sep|>")[(c + t) % 4], nasty[(3 * c + t) % 8]) for c in range(30) for t in range(7)]
    rows += [(5, 3, "assistant", "same turn"), (6, None, "user", "no turn")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(table, "conv_id", "turn", "role", "text").collect()
    assert len(got) == 30
    for r in got:
        turns = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        data = r.formatted.encode()
        assert [(a.decode(), b.decode()) for a, b in chat.read_turns(data)] == [t[1:] for t in turns]
        learnt = [chat.unescape(data[s.start:s.start + s.length]).decode() for s in r.loss_spans]
        assert learnt == [text for _, role, text in turns if role == "assistant"]
    assert chat.format_conversations(table.limit(0), "conv_id", "turn", "role", "text").count() == 0


def _texts(rnd, count, extra):
    plain = ["lamp", "river", "stone", "window", "garden", "paper", "music", "bread"]
    return [" ".join(rnd.choices(plain, k=40) + rnd.choices(extra, k=3 if extra != plain else 0)) for _ in range(count)]


def test_toxicity_recognises_forms_it_has_not_seen():
    rnd = random.Random(6)
    rude = ["blorkhead", "blorkface", "blorkish"]  # made-up insults
    samples = [(t, 1) for t in _texts(rnd, 60, rude)] + [(t, 0) for t in _texts(rnd, 60, ["table"])]
    model = toxicity.train(samples, {0: 600, 1: 60})
    scores = model.scores([*_texts(rnd, 20, ["blorkling"]), *_texts(rnd, 20, ["chair"]), *ODD])
    assert scores[:20].min() > 0.3 > scores[20:40].max()
    assert ((scores >= 0) & (scores <= 1)).all() and scores[40] == scores[41]
    assert np.isfinite(toxicity.train([], {}).scores(ODD)).all()


def test_quality_follows_the_examples():
    rnd = random.Random(7)
    good = _texts(rnd, 80, ["table"])
    poor = [re.sub(" ", "!! $$$ ", t.upper()) for t in _texts(rnd, 80, ["table"])]
    model = quality.train([(t, 1) for t in good[:60]] + [(t, 0) for t in poor[:60]], {0: 60, 1: 60})
    scores = model.scores([*good[60:], *poor[60:], *ODD])
    assert scores[:20].min() > 0.5 > scores[20:40].max()
    assert np.isfinite(scores).all() and np.isfinite(quality.train([], {}).scores(ODD)).all()


def test_language_is_learnt_from_examples():
    rnd = random.Random(9)
    words = {"en": "the and with from this that have which".split(), "fr": "le la les avec dans pour être où".split()}
    texts = [(" ".join(rnd.choices(w, k=30)), lang) for lang, w in words.items() for _ in range(40)]
    model = language.train(texts)
    names, scores = model.predict([t for t, _ in texts])
    assert names == [lang for _, lang in texts] and min(scores) > 0.5
    names, scores = model.predict([None, "", "123 !?", "²", "the"])
    assert names == ["und"] * 4 + ["en"] and scores[:4] == [0.0] * 4
    assert language.train([]).predict(["text"]) == (["und"], [0.0])
    # A language whose texts have letters only after a long start without any is learnt all the same.
    late = [("12 " * 2000 + t if lang == "fr" else t, lang) for t, lang in texts]
    assert language.train(late).predict([t for t, _ in texts])[0] == [lang for _, lang in texts]


@pytest.mark.parametrize("lang", [None, "und"])
def test_only_documents_without_a_letter_have_no_language(spark, documents, lang):
    docs = documents(list(enumerate([*ODD, "123 !?", "two words"]))).withColumn("lang", F.lit(lang).cast("string"))
    got = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in got} == {i: "und" for i in (4, 5, 6, 8)}
