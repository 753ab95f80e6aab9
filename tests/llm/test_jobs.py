"""What the corpus jobs return for a small folder of tables, against plain counting."""

import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm import jobs
from adtrail.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "\n\n", "12 34", "one", "Ünïcödé 日本", "long " * 20_000]
ENGLISH = "the river runs past a quiet mill where people bake bread and mend old boats every morning".split()
GERMAN = "der fluss zieht an einer stillen mühle vorbei wo leute brot backen und alte boote flicken".split()
RUDE = "grubbly snarfing wretchling blotface".split()  # made up for the test
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _fold(doc, n):
    return crc32(str(doc).encode()) % n


@pytest.fixture(scope="module")
def corpus():
    """Rows of documents (id, text, lang), labels and benchmark items."""
    rnd = random.Random(11)
    items = [(f"q{i}", " ".join(rnd.choice(ENGLISH) for _ in range(n))) for i, n in enumerate((5, 13, 20, 30))]
    docs, labels = [(i, text, None) for i, text in enumerate(ODD)], []
    for i in range(100, 260):
        words, lang = (ENGLISH, "en") if i % 2 else (GERMAN, "de")
        lines = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(3, 12))) for _ in range(4)]
        toxic = i % 5 == 0
        if toxic:
            lines[1] += " " + " ".join(rnd.choices(RUDE, k=4))
        if i % 7 == 0:
            lines.insert(2, "  All of these documents Share this line ")
        if i % 11 == 0:
            lines.append(items[i % 4][1].upper())
        if i % 13 == 0:
            lines.append("under the " + rnd.choice(list(PHRASES)).title())
        docs.append((i, "\n".join(lines), lang if i % 10 else None))
        labels.append((i, int(i % 3 > 0), int(toxic)))
    docs += [(300 + i, *docs[20][1:]) for i in range(4)]
    return docs, labels, [*items, ("none", None)]


def _write(spark, folder, docs, labels, items):
    # Columns of a table may bear the names that a job gives its own.
    own = {name: F.lit(name) for name in ("node", "kept_text", "n_lines", "score", "print", "ids", "held_out", "component", "mes")}
    tables = {"documents": spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns(
                  {"source": F.lit("web"), "n_chars": F.char_length("text").cast("long")}),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame(items, "item_id string, text string")}
    for name, table in tables.items():
        table.withColumns(own).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("corpus"), *corpus)


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(("job", "folds", "held"), [
    (jobs.document_toxicity, 4, 2), (jobs.document_language, 3, 1), (jobs.document_quality, 5, 0)])
def test_classifiers_never_learn_from_rows_held_out(spark, corpus, folder, tmp_path, job, folds, held):
    docs, labels, items = corpus
    out = {doc for doc, _, _ in docs if _fold(doc, folds) == held}
    other = _write(spark, tmp_path, [(d, t, "xx" if d in out else lang) for d, t, lang in docs],
                   [(d, 1 - q, 1 - t) if d in out else (d, q, t) for d, q, t in labels], items)
    got, again = _by_id(job(spark, folder)), _by_id(job(spark, other))
    assert got == again
    assert got.keys() == {d for d, _, _ in docs} and {d for d, r in got.items() if r.held_out} == out
    assert all(0 <= r.score <= 1 for r in got.values())
    if job is jobs.document_language:
        for doc, text, lang in docs:
            assert (got[doc].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
            if lang and doc % 11:  # the others quote an English passage
                assert got[doc].lang_pred == lang
    else:
        assert all(r.predicted == (r.score >= 0.3) for r in got.values())
    if job is jobs.document_toxicity:
        assert all(got[doc].predicted == toxic for doc, _, toxic in labels)


def test_lines_that_documents_share(spark, corpus, folder):
    docs = {doc: (text or "").split("\n") for doc, text, _ in corpus[0]}
    holders = defaultdict(set)
    key = lambda line: _lower(line.strip(" \t\n\v\f\r"))
    for doc, lines in docs.items():
        for line in lines:
            holders[key(line)].add(doc)
    got = _by_id(jobs.document_repeated_lines(spark, folder))
    for doc, lines in docs.items():
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        assert tuple(got[doc]) == (doc, len(lines), len(lines) - len(kept), _digest("\n".join(kept)))


def test_fingerprints_and_groups(spark, corpus, folder):
    prints = {}
    for doc, text, _ in corpus[0]:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if least < group[a]:
                group[a], changed = least, True
    got = _by_id(jobs.document_near_copies(spark, folder))
    assert {d: (r.fingerprint, r.component_id) for d, r in got.items()} == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def test_benchmark_passages(spark, corpus, folder):
    windows = defaultdict(set)
    for item, text in corpus[2]:
        words = WORD.findall(_lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item)
    got = _by_id(jobs.document_contamination(spark, folder))
    flagged = 0
    for doc, text, _ in corpus[0]:
        words, hit, found = WORD.findall(_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found |= windows[tuple(words[i:i + size])]
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        flagged += bad
        assert tuple(got[doc]) == (doc, len(words), len(hit), len(found), _digest(",".join(sorted(found))), bad)
    assert flagged


def test_license_names(spark, corpus, folder):
    got = _by_id(jobs.document_licenses(spark, folder))
    for doc, text, _ in corpus[0]:
        words = WORD.findall(_lower(text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        names = sorted({label for _, label in places})
        assert tuple(got[doc])[:6] == (doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(names))
        assert {*names} <= {*got[doc].labels.split(",")} and 0 <= got[doc].score <= 1


def test_tokens_decode_to_the_text(spark, corpus, folder):
    got = _by_id(jobs.document_tokens(spark, folder))
    assert {d: r.decoded_sha256 for d, r in got.items()} == {d: _digest(text or "") for d, text, _ in corpus[0]}
    assert all((r.n_tokens == 0) == (r.decoded_sha256 == _digest("")) for r in got.values())


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, corpus, folder):
    result = corpus_pipeline.run(spark, folder)
    got = _by_id(result)
    contaminated = {d for d, r in _by_id(jobs.document_contamination(spark, folder)).items() if r.contaminated}
    lettered = {d for d, text, _ in corpus[0] if re.search(r"[^\W\d_]", text or "")}
    copies = {300 + i for i in range(4)} | {corpus[0][20][0]}
    assert got.keys() <= lettered
    assert lettered - contaminated - copies <= got.keys()
    # Passages that several documents quote have gone from most of them as repeated lines.
    left = contamination(result, spark.read.parquet(f"{folder}/benchmark.parquet"), "doc_id", "item_id", "text")
    assert left.where(jobs.is_contaminated()).count() == 0
    assert all(r.lang and r.n_tokens == len(r.token_ids) / 4 for r in got.values())
    shared = [d for d, r in got.items() if "share this line" in (r.text or "").lower()]
    assert len(shared) <= 1
