"""Text jobs against brute force on small made-up rows, among them null, empty, tied and very long texts."""

import hashlib
import random
import re
import zlib
from collections import defaultdict
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loomkit.llm import decontamination, near_duplicates, repeated_passages, sequence_packing, toxicity, word_hashes
from loomkit.llm.components import connected_components
from loomkit.llm.token_ids import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, items string, n_hit int, component long, kept_text string, end long"
SPACES = re.compile("[^\x20\x09-\x0d]+")


def _sentence(rng, size):
    return [rng.choice(["tar", "Sun", "été", "it's", "oak,", "IV", "lime", "rue", "x9"]) + str(rng.randrange(40)) for _ in range(size)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared, base = _sentence(rng, 45), _sentence(rng, 120)
    out = [None, "", " \n\t ", "one", "One", "two words", "é É"]
    out += [" ".join(_sentence(rng, rng.randrange(1, 90))) for _ in range(25)]
    out += [" ".join(_sentence(rng, 30) + shared + _sentence(rng, 10)) for _ in range(12)]
    for _ in range(14):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "edit"
        out.append("\n".join(copy))
    out += [" ".join(base)] * 6 + [" ".join(shared * 3)] + [" ".join(_sentence(rng, 40_000) + shared)]
    rng.shuffle(out)
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", 1, 2, "clash", 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_benchmark_windows_are_found_word_by_word(spark, texts, documents):
    some = next(t for t in texts.values() if t and len(t.split()) > 60).split()
    items = [(1, " ".join(some[5:30]).upper().replace("É", "é")), (12, " ".join(some[20:45])), (3, "ONE"), (4, None), (5, "..."),
             (None, "two, words!"), (6, " ".join(some[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(_lower(text))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])] |= {str(item)} if item is not None else set()
    want = {}
    for doc, text in texts.items():
        words, hit, found = word.findall(_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[tuple(words[at : at + size])]
        want[doc] = (len(words), len(hit), sorted(found))
    got = decontamination.contaminated_words(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    clean = decontamination.without_benchmark_text(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, w in want.items() if not w[1]}
    assert clean.columns == documents.columns
    assert decontamination.contaminated_words(documents, benchmark.limit(0)).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize("part", [4096, 3])
def test_near_duplicates_equal_all_pairs(texts, documents, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    sets = {}
    for doc, text in texts.items():
        words = SPACES.findall(_lower(text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    low = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert got == {d: (len(s), low[d]) for d, s in sets.items()}


def test_only_later_passages_are_removed(texts, documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK", 5_000)
    split = {d: SPACES.findall(t or "") for d, t in texts.items()}
    first = {}
    for doc, words in sorted(split.items()):
        for at in range(len(words) - 19):
            first.setdefault(tuple(words[at : at + 20]), (doc, at))
    want = {}
    for doc, words in split.items():
        gone = {i for at in range(len(words) - 19) if first[tuple(words[at : at + 20])] != (doc, at) for i in range(at, at + 20)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    left = {r.doc_id: r.text for r in repeated_passages.first_occurrences(documents).collect()}
    assert all(left[d] == texts[d] for d, w in want.items() if not w[1])


def _removed_windows(texts):
    """Start of every window that also starts earlier, found without a Spark session."""
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    packed = pa.Table.from_batches(repeated_passages._packed_passages(1)(iter([batch.slice(0, 1), batch.slice(1)])))
    found = pa.Table.from_batches(repeated_passages._repeated_runs(iter(packed.to_batches())))
    return {
        (r["doc_id"], at) for r in found.to_pylist() for at in range(r["start"], r["end"] - repeated_passages.WINDOW + 1)
    }


def test_only_windows_with_equal_hashes_are_compared(monkeypatch):
    rng = random.Random(5)
    one, two = (" ".join(f"{w}{i}" for i, w in enumerate(_sentence(rng, 60))) for _ in range(2))
    compared = []
    monkeypatch.setattr(word_hashes, "blake2b", lambda value, **how: compared.append(value) or blake2b(value, **how))
    assert _removed_windows([one, two]) == set()
    assert not compared
    # The second text ends with the last 25 words of the first one.
    tail = " ".join(one.split()[-25:])
    assert _removed_windows([one, two + "\t" + tail]) == {(1, at) for at in range(60, 66)}
    assert len(set(compared)) == 6


def test_windows_with_equal_hashes_but_other_words_stay(monkeypatch):
    monkeypatch.setattr(
        word_hashes.WordRuns, "window_hashes", lambda words, size: np.zeros(len(words.starts) - size + 1, np.uint64)
    )
    rng = random.Random(6)
    one, two = (" ".join(_sentence(rng, 50)) for _ in range(2))
    assert _removed_windows([one, two]) == set()
    assert _removed_windows([one, one + " " + two]) == {(1, at) for at in range(31)}


def test_window_hashes_do_not_depend_on_the_place():
    words = [w.encode() for w in _sentence(random.Random(7), 40)]
    far = b"x" * 70_000 + b" " + b"y " * 40_000
    near = word_hashes.WordRuns(b" ".join(words)).window_hashes(4)
    assert len(set(near.tolist())) == 37
    assert word_hashes.WordRuns(far + b" ".join(words)).window_hashes(4)[-37:].tolist() == near.tolist()


def test_few_links_stay_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(1, 2), (3, 2), (3, 4), (8, 9)], "a long, b long"))
        assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)}
        # The second half of the result, one row per component, comes straight from a shuffle.
        assert found.rdd.getNumPartitions() <= 64 + spark.sparkContext.defaultParallelism
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()
    assert sequence_packing.pack_documents(none, tokenizer_path()).isEmpty()
    assert toxicity.score_toxicity(none, labels).isEmpty()
    assert {r.score for r in toxicity.score_toxicity(documents, labels).collect()} == {0.5}


def test_pieces_encode_like_whole_texts(texts):
    odd = ["don't I'LL 'S d'accord #'s ''s", "a<|endoftext|>b", "<|ENDOFTEXT|>", "é!ü “a” “!b” ΑΣ'", "\x00 a\x1cb", "a\u0338 ≠", None]
    values = [*odd, *texts.values()]
    own = encoder(tokenizer_path())
    ids, counts = own.encode([None if t is None else t.encode() for t in values])
    want = [own._tokenizer.encode(t or "", add_special_tokens=False).ids for t in values]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_packing_is_gapless_and_tight(documents):
    places, total = defaultdict(list), 0
    for r in sequence_packing.pack_documents(documents, tokenizer_path(), capacity=256).collect():
        places[r.sequence_id].append((r.offset, r.length))
        total += r.length
    for run in places.values():
        ends = [0]
        for offset, length in sorted(run):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(places) <= 1.05 * total / 256 + 1


def test_insults_are_learnt_for_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for doc in range(900):
        toxic = doc % 6 == 0
        words = [f"w{rng.randrange(300)}" for _ in range(40)] + (["blockhead", "nitwit"] if toxic else [])
        rows.append((doc, " ".join(rng.sample(["".join(chr(97 + int(c)) if c.isdigit() else c for c in w) for w in words], len(words))), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(frame.drop("toxic"), frame.drop("text")).join(frame, "doc_id").where("held_out").collect()
    assert len(scored) > 200
    assert sum(r.predicted == r.toxic for r in scored) >= 0.98 * len(scored)


def _colliding_words() -> tuple[str, str]:
    """Two words of 1,024 letters that every polynomial hash modulo 2**64 takes for equal (made up for the test)."""
    one, other = "a", "b"
    while len(one) < 1024:
        one, other = one + other, other + one
    return one, other


def test_words_made_to_collide_stay_apart(spark):
    one, other = _colliding_words()
    lead = [f"w{i}" for i in range(19)]
    texts = [" ".join([*lead, one]), " ".join([*lead, other]), f"x {one} y z u", f"x {other} y z u"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.n_removed for r in repeated_passages.remove_repeated_passages(documents).collect()} == {0}
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert (groups[2], groups[3]) == (2, 3)
    plain = Tokenizer.from_file(tokenizer_path())
    ids, counts = encoder(tokenizer_path()).encode([t.encode() for t in texts])
    assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    assert counts.tolist() == [len(plain.encode(t, add_special_tokens=False).ids) for t in texts]


def test_toxicity_learns_what_only_two_words_tell_together(spark):
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(3000):
        first, second = rng.integers(0, 2, 2)
        words = [f"w{n}" * 2 for n in rng.integers(0, 400, 30)] + ["tall"] * first + ["green"] * second
        rows.append((i, " ".join(chr(97 + int(c)) if c.isdigit() else c for c in " ".join(words))))
        labels.append((i, int(first != second)))
    scored = toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    right = [(r.score >= 0.5) == labels[r.doc_id][1] for r in scored.where("held_out").collect()]
    assert sum(right) >= 0.9 * len(right)


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark):
    texts = [None, "", "Über, it's", "one two " * 5000, "x" * 30_000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    plain = Tokenizer.from_file(tokenizer_path())
    want = set()
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, sequence_packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = ids[start : start + 100]
            want.add((i, piece, start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())))
    packed = sequence_packing.pack_documents(frame, tokenizer_path(), capacity=100)
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed.collect()} == want
