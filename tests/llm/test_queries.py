"""Every corpus query over whole tables against a direct version of what it returns."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pytest
import xxhash

from cartwright.llm import queries
from cartwright.llm.tables import corpus_table
from tests.conftest import sf_dir

SPACES = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def data_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    """Text of each document, null as empty, in the order of ids."""
    rows = corpus_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def words(text):
    return [w for w in re.split(f"[{SPACES}]+", text) if w]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def covered(size, starts, length):
    marks = bytearray(size)
    for start in starts:
        marks[start:start + length] = b"\1" * length
    return marks


def found(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_url_verdicts(spark, data_dir):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url").collect()
    got = found(queries.url_verdicts(spark, data_dir), "page_id", "host", "path", "rule", "verdict")
    assert len(got) == len(pages)
    for page, url in pages:
        rest = (url or "").partition("://")[2]
        host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
        fits = [r for r in rules if ("." + lower(host)).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert got[page][:3] == (lower(host), path, rule)
        assert got[page][3] == rules[rule] if rule else got[page][3] in ("allow", "block")


def test_repeated_strings_removed(spark, data_dir, texts):
    seen, want = set(), {}
    for doc, text in texts.items():
        data, late = text.encode(), []
        for i in range(len(data) - 99):
            code = xxhash.xxh64_intdigest(data[i:i + 100])
            late += [i] if code in seen else []
            seen.add(code)
        marks = covered(len(data), late, 100)
        kept = bytes(b for b, gone in zip(data, marks) if not gone)
        want[doc] = len(data), len(data) - len(kept), len(re.findall(b"\1+", marks)), digest(kept)
    got = found(queries.repeated_strings_removed(spark, data_dir), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == want and any(w[1] for w in want.values())


def test_repeated_passages_removed(spark, data_dir, texts):
    first, want = {}, {}
    for doc, text in texts.items():
        own, late = words(text), []
        for i in range(len(own) - 12):
            late += [i] if first.setdefault(tuple(own[i:i + 13]), doc) < doc else []
        marks = covered(len(own), late, 13)
        want[doc] = len(own), sum(marks), digest(" ".join(w for w, gone in zip(own, marks) if not gone))
    got = found(queries.repeated_passages_removed(spark, data_dir), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == want and any(w[1] for w in want.values())


def test_benchmark_leaks(spark, data_dir, texts):
    def tokens(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))

    windows = defaultdict(set)
    for item, text in corpus_table(spark, data_dir, "benchmark").select("item_id", "text").collect():
        own = tokens(text)
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[i:i + 10])].add(str(item))
    sizes, want = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        own, items, marks = tokens(text), set(), bytearray()
        marks = bytearray(len(own))
        for size in sizes:
            for i in range(len(own) - size + 1):
                if hit := windows.get(tuple(own[i:i + size])):
                    items |= hit
                    marks[i:i + size] = b"\1" * size
        want[doc] = len(own), sum(marks), len(items), digest(",".join(sorted(items))), any(marks)
    got = found(queries.benchmark_leaks(spark, data_dir), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want and any(w[1] for w in want.values())


def test_token_digests(spark, data_dir, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for doc, text in texts.items():
        ids = library.encode(text)
        want[doc] = len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))
    assert found(queries.token_digests(spark, data_dir), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_language_predictions_on_texts_not_learned_from(spark, data_dir):
    langs = {r.doc_id: r.lang for r in corpus_table(spark, data_dir, "documents").collect()}
    got = found(queries.language_predictions(spark, data_dir), "doc_id", "held_out", "lang_pred", "score")
    assert {doc: g[0] for doc, g in got.items()} == {doc: zlib.crc32(str(doc).encode()) % 3 == 1 for doc in langs}
    assert all(0 <= score <= 1 and lang in {*langs.values(), "und"} for _, lang, score in got.values())
    right = [lang == langs[doc] for doc, (held_out, lang, _) in got.items() if held_out and langs[doc]]
    assert sum(right) > 0.85 * len(right)


def test_text_quality(spark, data_dir, texts):
    want = {}
    for doc, text in texts.items():
        own, lines = words(text), [line for line in text.split("\n") if words(line)]
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        counts = Counter(windows)
        repeated = sum(covered(len(own), [i for i, w in enumerate(windows) if counts[w] > 1], 8))
        want[doc] = (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                     repeated, len(own) < 20 or 100 * repeated > 30 * len(own))
    got = found(queries.text_quality(spark, data_dir), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed", "kept")
    assert {doc: g[:-1] for doc, g in got.items()} == want
    assert not any(g[-1] for g in got.values() if g[-2]) and any(g[-1] for g in got.values())


def test_near_duplicates(spark, data_dir, texts):
    marks = {}
    for doc, text in texts.items():
        own = words(lower(text))
        codes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 4]), 42) for i in range(max(len(own) - 3, min(len(own), 1)))]
        marks[doc] = sum((2 * sum(c >> bit & 1 for c in codes) > len(codes)) << bit for bit in range(64))
    group, close = {doc: doc for doc in marks}, [
        (a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 4]
    while any(group[a] != group[b] for a, b in close):
        for a, b in close:
            group[a] = group[b] = min(group[a], group[b])
    got = found(queries.near_duplicates(spark, data_dir), "doc_id", "fingerprint", "component_id")
    assert got == {doc: (f"{mark:016x}", group[doc]) for doc, mark in marks.items()}


def test_document_secrets(spark, data_dir, texts):
    assign = re.compile("((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    want = {}
    for doc, text in texts.items():
        spans = {"assign": [m for m in assign.finditer(text) if len(m[2]) >= 8],
                 "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
                 "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]}
        ranked = sorted((m.start(), order, kind, m.end()) for order, (kind, found_) in enumerate(spans.items()) for m in found_)
        want[doc] = *map(len, spans.values()), digest(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in ranked))
    got = found(queries.document_secrets(spark, data_dir), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert got == want


def test_copies_collocations_and_alignment_read_every_document(spark, data_dir, texts):
    copies = found(queries.copied_documents(spark, data_dir), "doc_id", "group_size", "kept", "text_sha256")
    plain = {doc: re.sub(f"[{SPACES}]+", " ", text) for doc, text in texts.items()}
    sizes = Counter(plain.values())
    assert {doc: (c[0], c[2]) for doc, c in copies.items()} == {d: (sizes[t], digest(t)) for d, t in plain.items()}
    assert sum(c[1] for c in copies.values()) == len(sizes)
    aligned = found(queries.token_alignment(spark, data_dir), "doc_id", "n_groups", "n_links")
    assert aligned.keys() == texts.keys() and all(groups == links for groups, links in aligned.values())
    ranks = defaultdict(list)
    for row in queries.phrase_collocations(spark, data_dir).collect():
        ranks[row.lang].append(row["rank"])
        assert row.a >= 30 and row.score == 2_000_000 * row.a // (row.l + row.r)
    assert ranks and all(sorted(r) == list(range(1, len(r) + 1)) for r in ranks.values())
