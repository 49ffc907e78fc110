"""Round trips and brute-force comparisons for tokens, vectors, archives, URLs and chats."""

import hashlib
import re
import zlib
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loomkit.llm import chat_format, similar_vectors, token_store, url_rules, web_archive
from loomkit.llm.token_ids import tokenizer_path
from loomkit.llm.wavelet_matrix import WaveletMatrix


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 70, 3000) ** 2
    matrix, plain = WaveletMatrix.build(ids), ids.tolist()
    assert matrix.decode().tolist() == plain
    assert [matrix.access(i) for i in range(0, 3000, 97)] == plain[::97]
    for token in (0, 9, 69**2, 5, 1 << 20):
        assert matrix.count(token) == plain.count(token)
        assert matrix.count(token, 1234) == plain[:1234].count(token)
        places = [i for i, x in enumerate(plain) if x == token]
        assert [matrix.find(token, n) for n in range(len(places))] == places
    assert WaveletMatrix.build(ids[:0]).decode().tolist() == []


def test_token_store_keeps_order_and_counts(spark, tmp_path):
    rows = [(5, "b a"), (1, None), (3, "a a a"), (-2, "")]
    path = str(tmp_path / "store")
    token_store.write_token_store(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_path())
    got = sorted(tuple(r)[:3] for r in token_store.stored_documents(spark, path).collect())
    assert got == [(-2, 0, 1), (1, 1, 1), (3, 2, 4), (5, 6, 3)]
    assert token_store.count_token(spark, path, token_store.END_ID) == 4


def test_vector_groups_equal_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(scale=0.12, size=16)).tolist() for c in centres for _ in range(30)]
    vectors += [vectors[0]] * 50 + [None, [], [0.0] * 16, [None, 1.0], [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    usable = [(i, np.float32(v).astype(float)) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    low, links = list(range(len(vectors))), [0] * len(vectors)
    for size in (2, 16):
        own = [(i, v / np.linalg.norm(v)) for i, v in usable if len(v) == size]
        close = np.array([v for _, v in own]) @ np.array([v for _, v in own]).T >= similar_vectors.COSINE
        at = np.array([i for i, _ in own])
        names = at.copy()
        for _ in range(20):
            names = np.where(close, names, len(vectors)).min(axis=1)
        for i, name, n in zip(at, names, close.sum(axis=1) - 1, strict=True):
            low[i], links[i] = int(name), int(n)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.similar_vector_groups(frame, shards=3).collect()}
    found = sum(g[0] for g in got.values())
    assert 0.99 * sum(links) <= found <= sum(links)
    assert {i: g[1] for i, g in got.items()} == dict(enumerate(low))
    assert all(g[2] == (g[1] == i) for i, g in got.items())


def test_links_found_from_one_end_join_both(monkeypatch):
    search = similar_vectors._found

    def from_smaller_ids_only(graph, units, queries, beam):
        row, node = search(graph, units, queries, beam)
        return row[row <= node], node[row <= node]

    monkeypatch.setattr(similar_vectors, "_found", from_smaller_ids_only)
    unit = np.array([1.0, 0.0]).tobytes()
    rows = [{"shard": "2/0", "role": role, "vec_id": i, "unit": unit, "copies": 1} for role in (0, 1) for i in (4, 9)]
    links = pa.Table.from_batches(similar_vectors._shard_links(iter([pa.RecordBatch.from_pylist(rows)])))
    assert {(r["a"], r["b"]) for r in links.to_pylist()} >= {(9, 4)}
    assert sum(links.column("links").to_pylist()) == 1


@pytest.mark.parametrize("pairs", [0, 2])
def test_audit_widens_a_beam_that_finds_only_the_vector_itself(monkeypatch, pairs):
    def blind_below_128(graph, units, queries, beam):
        return np.nonzero(queries @ units.T >= (similar_vectors.COSINE if beam >= 128 else 1 - 1e-9))

    monkeypatch.setattr(similar_vectors, "_found", blind_below_128)
    units = np.random.default_rng(3).normal(size=(500, 64))
    units[:pairs] = units[pairs : 2 * pairs] + 0.1 * units[:pairs]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert similar_vectors._audited_beam(None, units) == 128


@pytest.mark.parametrize("split", ["128m", "3000"])
def test_archives_survive_openings_in_payloads(spark, tmp_path, split):
    # Corrupted and misleading payloads, made up for the test.
    fake = "x WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabc"
    html = [None, "", fake, fake * 9, "é" * 60, "é" * 60, fake * 9, "WARC/1.0\r\n", "\r\n\r\n" * 50, "short", "short"]
    # These hold whole records: one at the payload's end, one inside it, and several in a row.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    html += [f"x {inner}", f"x {inner}\r\n\r\n{fake}", f"{inner}\r\n\r\n" * 9, f"x {inner}\r\n\r\n" * 200]
    pages = [(i, None if i == 3 else f"http://a.example/WARC/1.0\r\n{i}", h) for i, h in enumerate(html)]
    path = str(tmp_path / "archive")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = web_archive.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for i, h in enumerate(html):
        raw = (h or "").encode()
        first = html.index(h) if len(raw) >= web_archive.REVISIT_BYTES else i
        kind = ("response", None) if first == i else ("revisit", f"urn:page:{first}")
        want.append((f"urn:page:{i}", len(raw), hashlib.sha256(raw).hexdigest(), *kind))
    got = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got) == sorted(want)


def test_longest_url_rule_decides(spark):
    urls = {
        "http://net/": "net/", "http://a.NET/x": "net/", "http://a.net": None, "http://inet/": None, "net/": None,
        "x://example.net/en/a?b": "example.net/en/", "x://w.example.net/en": "net/", "x://example.net/EN/": "net/",
        "x://example.com/de/#": "example.com/de/", "x://a.org/fr/": "org/fr/", "x://a.org/?/fr/": None, None: None,
    }
    rows = list(enumerate(urls))
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert {rows[r.page_id][1]: r.rule for r in got} == urls
    assert {r.verdict for r in got if r.rule is None} == {"allow"}


# Invented chat turns; some imitate the template's control strings.
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("as\nsistant", "\\<s>\\\\"), ("assistant", ""),
         ("", "[\\INST]"), ("assistant", "é\\")]


def test_turns_and_loss_survive_formatting():
    text, ranges, rewritten = chat_format.render(chat_format.instruction_template, TURNS[:1], TURNS[1:])
    assert not rewritten
    assert chat_format.parse_turns(text) == TURNS[1:]
    assert [chat_format.unescape(text[s:e]) for s, e in ranges] == [t for r, t in TURNS[1:] if r == "assistant"]


def test_a_template_that_rewrites_history_gets_no_loss():
    def last_answer_only(messages):
        return "".join(f"{r}:{t if i == len(messages) - 1 or r == 'user' else '-'};" for i, (r, t) in enumerate(messages))

    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert chat_format.render(last_answer_only, [], turns)[1:] == ([], True)


def test_long_conversations_are_cut_and_read_back_whole(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(100)] + [(2, None, None, None), (2, 40, "assistant", "x")]
    rows += [rows[3]]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.formatted_digests(frame).collect()}
    own = sorted(r[1:] for r in rows if r[0] == 1)
    assert got[1].n_turns == 101
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("".join(t for _, r, t in own if r == "assistant").encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (2, 1)


def test_templates_see_all_earlier_turns(spark):
    def numbered(messages):
        if messages[0][0] != "user":
            raise ValueError("a user must begin")
        return "".join(f"{i}/{messages[0][1]}/{role}:{text};" for i, (role, text) in enumerate(messages))

    def shortens_long_ones(messages):
        return "".join(f"{role}:{text};" for role, text in messages[len(messages) // 40 :])

    # Invented chat turns.
    turns = [("assistant" if i % 2 else "user", f"t{i}") for i in range(50)]
    frame = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    [row] = chat_format.format_conversations(frame, numbered).collect()
    assert (row.text, row.rewritten) == (numbered(turns), False)
    assert [row.text[s.start : s.end] for s in row.loss] == [t for r, t in turns if r == "assistant"]
    [row] = chat_format.format_conversations(frame, shortens_long_ones).collect()
    assert (row.text, row.loss, row.rewritten) == (shortens_long_ones(turns), [], True)


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Invented chat turns.
    rows = [(c, i, "assistant" if i % 2 else "user", f"{c} t{i}") for c in (None, 0, 2**60, 2**60 + 1) for i in range(40)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.turns_sha256) for r in chat_format.formatted_digests(frame).collect()}
    assert got == {
        c: (40, hashlib.sha256("".join(f"{r}\n{t}\n" for own, _, r, t in rows if own == c).encode()).hexdigest())
        for c in (None, 0, 2**60, 2**60 + 1)
    }


def test_a_rule_without_a_path_ends_with_the_host(spark):
    urls = ["http://example/a", "http://www.example", "http://example.community/", "http://myexample/", "http://a.example?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r.verdict for r in url_rules.judge_urls(pages, [("example", "block")]).collect()}
    assert got == dict(zip(urls, ["block", "block", "allow", "allow", "block"], strict=True))


def test_archive_headers_are_complete_in_any_time_zone(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a.example/", "x" * 200) for i in range(2)], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        web_archive.write_archives(pages, str(tmp_path / "archive"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(f.read_text() for f in (tmp_path / "archive").glob("part-*"))
    times = [datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ") for t in re.findall("WARC-Date: (.*)", text)]
    assert len(times) == 2 and all(abs((datetime.now(timezone.utc).replace(tzinfo=None) - t).total_seconds()) < 600 for t in times)
    revisit = next(r for r in text.split("WARC/1.0") if "WARC-Type: revisit" in r)
    assert "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest" in revisit


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors.similar_vector_groups(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_rules.judge_urls(pages).count() == 0
    web_archive.write_archives(pages, str(tmp_path / "archive"))
    documents = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_token_store(documents, str(tmp_path / "store"), tokenizer_path())
    assert token_store.stored_documents(spark, str(tmp_path / "store")).count() == 0


def test_stored_ids_of_long_and_odd_texts_are_those_of_the_tokenizer(spark, tmp_path):
    texts = [None, "", "it's one", "Ünï <|endoftext|> x", "word, " * 60_000, "z" * 100_000]
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int, ids_crc32 string")
    path = str(tmp_path / "store")
    token_store.write_token_store(frame, path, tokenizer_path())
    plain = Tokenizer.from_file(tokenizer_path())
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, token_store.END_ID] for t in texts]
    want = {i: (len(x), zlib.crc32(np.array(x, dtype="<u4").tobytes())) for i, x in enumerate(ids)}
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_store.stored_documents(spark, path).collect()} == want
