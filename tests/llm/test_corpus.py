"""Each corpus operator against a brute-force version, a round trip or held-out accuracy.

All texts, pages, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ferry.llm import (byte_bpe, exact_dedup, html_text, language_id, line_dedup, packing, pii, quality_rules, queries,
                       samples, simhash, toxicity)
from tests.sqlcheck import assert_matches

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, digest STRING"
LONG = " ".join(f"word{i} číslo" for i in range(20_000))
ROWS = [
    (1, "Hello  world,\n\tit's 2024 — naïve café 😀😀", "en", "a", 1, "x"), (2, None, None, None, None, None),
    (3, "", "en", "a", 0, ""), (4, "Helloworld, it's 2024 — naïvecafé 😀😀 ", "en", "b", 1, "x"),
    (5, LONG, "en", "b", 1, "x"), (6, LONG + " end", "en", "b", 1, "x"), (7, LONG, "en", "c", 1, "x"),
    (7, LONG, "en", "c", 1, "x"), (None, "no id here <|endoftext|>", "en", None, 1, "x"), (8, " \n\x1c\x85 ", "de", "a", 1, "x"),
]
OPERATORS = {
    "lines": line_dedup.without_boilerplate,
    "tokens": lambda d: byte_bpe.round_trip(d, queries.tokenizer_file("byte_bpe_50k.tiktoken")),
    "languages": lambda d: language_id.identify(d, d.select("doc_id", "lang")),
    "quality": lambda d: quality_rules.judge(d, labels(d)), "good": lambda d: quality_rules.good_documents(d, labels(d)),
    "toxicity": lambda d: toxicity.toxic_spans(d, labels(d)), "copies": exact_dedup.duplicate_groups,
    "distinct": exact_dedup.distinct_documents, "pii": pii.personal_data, "redacted": pii.redact,
    "packing": lambda d: packing.pack(d, queries.tokenizer_file("word_bpe_49k.json")),
    "near": simhash.near_duplicates, "near_distinct": simhash.distinct_documents,
}


def labels(docs):
    return docs.selectExpr("doc_id", "1 quality", "0 toxic").distinct()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_missing_rows(spark, docs, name):
    whole, none = OPERATORS[name](docs).collect(), OPERATORS[name](docs.limit(0)).collect()
    assert none == []
    if name == "packing":
        assert len(whole) >= len(ROWS)
    elif name not in ("good", "distinct", "near_distinct"):
        assert len(whole) == len(ROWS)


def test_line_dedup_matches_sql(spark, small_dir, tmp_path):
    assert_matches(queries.unshared_lines(spark, small_dir), line_dedup.WITHOUT_BOILERPLATE_SQL, small_dir, str(tmp_path))


def test_tokens_are_those_of_the_rank_file_and_decode_to_the_text(spark, docs):
    import tiktoken

    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    expected = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.codec(byte_bpe.read_definition(spark, path))
    chance = np.random.default_rng(1)
    mixed = ["".join(chance.choice(list("ab'sé 😀\n\t\x85\xa0  1½!ñß"), 60)) for _ in range(300)]
    for text in [r[1] or "" for r in ROWS] + mixed:
        ids = codec.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert codec.decode(ids).decode() == text
        own = codec.tokenizer.encode(text, add_special_tokens=False).offsets
        assert list(zip(*(side.tolist() for side in codec.offsets(text, ids)))) == own
    encoded = byte_bpe.encode(docs.where("doc_id = 1"), path)
    row, text = encoded.first(), ROWS[0][1]
    assert len(row.ids) == len(row.starts) and row.starts[0] == 0 and row.ends[-1] == len(text)
    assert byte_bpe.decode(encoded, path).first().text == text


def test_language_of_held_out_documents(spark, small_dir):
    docs = queries.table(spark, small_dir, "documents").select("doc_id", "lang", "text")
    found = queries.languages(spark, small_dir).where("held_out").join(docs, "doc_id").where("length(text) > 200").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) > 0
    assert language_id.Model(["en"], np.zeros((1 << 16, 1))).predict("123 !?")[0] == "und"


def test_quality_measures_and_verdicts(spark, small_dir):
    text = "a b c a b c d\nx\nx\n \n \ny #|"
    found = quality_rules.measures(text.encode(), np.zeros(1 << 16), 0.0)
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == \
        (11, 12, 2, 1, 6)
    assert found["base_failed"] and not found["kept"]
    judged = queries.quality_verdicts(spark, small_dir).where("NOT base_failed").join(
        queries.table(spark, small_dir, "labels"), "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.95 * len(judged) > 0


def test_toxic_documents_and_spans():
    clean = [(f"the garden {i} was green and the house stood by the river", 0) for i in range(60)]
    toxic = [(f"the garden {i} was green, you zorgling fool of the river", 1) for i in range(30)]
    model = toxicity.train(clean + toxic)
    new = ["a green house, you Zorgling fool! by the river".split(), "a green house by the river".split()]
    chances = model.token_chances(new)
    assert int(chances[0].argmax()) in (3, 4, 5) and chances[0][4] > 0.5 > chances[1].max()
    assert model.score(chances[0]) >= toxicity.TOXIC_FROM > 0.5 > model.score(chances[1])


def test_forward_backward_equals_the_sum_over_all_tag_rows():
    chance = np.random.default_rng(3)
    emission, follow = chance.normal(size=(1, 5)), chance.normal(size=(3, 2))
    mask = np.array([[True] * 4 + [False]])
    weight, total = np.zeros(4), 0.0
    for code in range(16):
        tags = [code >> i & 1 for i in range(4)]
        w = np.exp(follow[2][tags[0]] + sum(emission[0, i] * t for i, t in enumerate(tags))
                   + sum(follow[a][b] for a, b in zip(tags, tags[1:])))
        weight, total = weight + w * np.array(tags), total + w
    assert np.allclose(toxicity.marginals(emission, mask, follow)[0][0, :4], weight / total)


def equal_texts(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    return groups


def test_exact_copies(spark, docs):
    groups = equal_texts([r[:2] for r in ROWS])
    expected = sorted((hashlib.sha256(k.encode()).hexdigest(), len(v), min(v)[2]) for k, v in groups.items() for _ in v)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert sorted((r.text_sha256, r.group_size, r.keep_id or 0) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups) == exact_dedup.distinct_documents(docs).count()


def test_spilled_and_colliding_texts_stay_apart():
    import pyarrow as pa

    texts = [f"text {i % 40}" for i in range(400)]
    rows = [{"best": [0, 0, i, i], "size": 1, "member": i, "doc": {"text": t}} for i, t in enumerate(texts)]
    schema = exact_dedup._record_schema(pa.schema([("text", pa.string())]))
    for digest in (lambda c: hashlib.sha256(c).digest(), lambda c: b"same for all texts"):
        groups = list(exact_dedup.grace_groups(rows, schema, digest, table_bytes=5_000))
        assert len(groups) == 40 and {g.size for g in groups} == {10}


def test_packing_keeps_every_id_once_and_the_mixture(spark, small_dir):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file("word_bpe_49k.json")
    docs = queries.table(spark, small_dir, "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoder, at, filled = Tokenizer.from_file(path), defaultdict(int), defaultdict(list)
    ids = {k: np.array(encoder.encode(t, add_special_tokens=False).ids + [1], "<u4") for k, t in texts.items()}
    for r in queries.packed_pieces(spark, small_dir).orderBy("doc_id", "start").collect():
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        at[r.doc_id] += r.length
        filled[r.sequence_id].append((r.offset, r.length))
    assert all(at[k] == len(v) for k, v in ids.items())
    ends = []
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        ends.append(end)
    assert sorted(ends)[1:] == [packing.SEQUENCE_TOKENS] * (len(ends) - 1)
    wanted = packing.pack(docs, path, shares={"src0": 0.5}, window_tokens=8192)
    first = wanted.where("sequence_id < 4").join(docs.select("doc_id", "source"), "doc_id").groupBy("source").sum("length").collect()
    shares = {r[0]: r[1] for r in first}
    assert 0.25 < shares.get("src0", 0) / sum(shares.values()) < 0.6


def test_personal_data():
    card, iban = "4539 1488 0343 6467", "DE89 3704 0044 0532 0130 00"
    text = f"Mail a.b@x.example.com or @y, call +1 (212) 555-0100; {card}, 10.0.0.256 10.0.0.7, account {iban}, 123-45-6789"
    spans = pii.find_spans(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [
        ("email", "a.b@x.example.com"), ("phone", "+1 (212) 555-0100"), ("card", card), ("ip", "10.0.0.7"), ("iban", iban)]
    assert [k for _, _, k in pii.find_spans("His SSN is 123-45-6789.")] == ["national_id"]
    assert not pii.luhn(card.replace(" ", "")[:-1] + "8") and not pii.mod97(iban[:-1] + "1")
    assert pii.redacted(text, spans).count("<") == 5
    assert pii.find_spans("a" * 100_000 + "1" * 100_000 + "@") == []


@pytest.mark.parametrize("shares, windows", [({"src0": 0.5}, 18), ({"src0": 0.6, "src1": 0.4}, 15), ({"src0": 0.5, "none": 0.3}, 18)])
def test_named_sources_get_their_share_over_many_windows(spark, shares, windows):
    docs = spark.range(4_000).selectExpr("id doc_id", "repeat('a ', 99) text", "concat('src', id % 20) source").repartition(3, "doc_id")
    packed = packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), shares, window_tokens=2048, least_run=64)
    rows = packed.selectExpr("doc_id % 20 source", "length", "sequence_id").collect()
    assert sum(r.length for r in rows) == 400_000
    first = [r for r in rows if r.sequence_id < windows]
    share = sum(r.length for r in first if r.source == 0) / sum(r.length for r in first)
    assert abs(share - shares["src0"]) < 0.03


@pytest.mark.parametrize("text", [
    "{de} BIC COBADEFFXXX", "{de} 2024", "{de} {gb} EUR 50", "REF AB12 {de} PAID", "{gb}", "DE89370400440532013000 BIC {gb} X"])
def test_bank_accounts_beside_capitals_and_digits(text):
    numbers = {"de": "DE89 3704 0044 0532 0130 00", "gb": "GB82 WEST 1234 5698 7654 32"}
    text = text.format(**numbers)
    found = [text[a:b] for a, b, kind in pii.find_spans(text) if kind == "iban"]
    assert found == [n for n in ("DE89370400440532013000", *numbers.values()) if n in text]


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
        <div class="ad">Buy this now</div><article><h1>Fish &amp; chips</h1><p>One <b>bold</b><br>word<p>Two&nbsp;
        lines<aside>Read this too</aside><div id="comments"><p>First!</p></div></article><footer>(c) me</footer></body>"""
    assert html_text.main_text(page) == "Fish & chips\n\nOne bold word\n\nTwo lines"
    assert html_text.main_text("") == "" and html_text.main_text("<p <<div>") is not None


@pytest.mark.parametrize("head", [
    "<head><title>T</title><meta name=a content='b > <i>c</i>'><body>", "<head><title>T</title><script>var a = '<p>no';</script>",
    "<head><title>T</head><body>", "<head><meta content=\"a><link href=\"b\"></head><body>", "<head><!-- no </head><body>"])
def test_a_head_ends_without_its_end_tag(head):
    assert html_text.main_text(f"<html>{head}<article><h1>Fish</h1><p>One word</article>") == "Fish\n\nOne word"


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">', '<div class="content-sidebar-wrap">', '<div class="sidebar"><main>', '<div class="menu-open" id="page">'])
def test_a_wrapper_named_like_a_side_element_keeps_its_article(wrapper):
    page = f"""{wrapper}<article class="post category-social"><h1>Fish</h1><p>One word</p>
        <div id="comments"><article class="comment"><p>First!</p></article></div></article>
        <div class="sidebar"><article><p>Read this too</p></article></div><div class="footer">(c) me</div></div>"""
    assert html_text.main_text(page) == "Fish\n\nOne word"


def test_articles_in_a_sidebar_are_no_main_text():
    story = "The river was green and the house stood by it. " * 5
    page = f'<div class="post"><p>{story}</p></div><div class="sidebar"><article><p>Read this too</p></article></div>'
    assert html_text.main_text(page) == story.strip()


def test_quality_is_learnt_from_all_labelled_documents(spark):
    docs = spark.range(12_000).selectExpr("id doc_id", "repeat(concat(sha2(string(id), 256), ' '), 2) text")
    ratios, threshold = quality_rules.fit(docs, labels(docs))
    assert not ratios.any() and threshold == -np.inf


@pytest.mark.parametrize("most", [quality_rules.MOST_BITMAPS, 1])
def test_trusted_documents_are_found_without_moving_texts(spark, monkeypatch, most):
    monkeypatch.setattr(quality_rules, "MOST_BITMAPS", most)
    ids = [None, -40_000, -32_768, -9, -1, 0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 2 ** 40, 2 ** 63 - 1]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids + ids[:7]], "doc_id bigint, text string")
    chosen = spark.createDataFrame([(i,) for i in ids[1::2]], "doc_id bigint")
    found = quality_rules.with_ids(docs, chosen)
    assert sorted(map(tuple, found.collect())) == sorted((i, f"text {i}") for i in ids + ids[:7] if i in ids[1::2])
    if most > 1:
        with_text = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line]
        assert with_text and all("rightHint=(strategy=broadcast)" in line for line in with_text)


def test_quality_threshold_parts_good_from_bad():
    scores, good, bad = np.array([-2.0, -1.0, 0.5, 1.5]), np.array([0, 1, 9, 5]), np.array([7, 5, 1, 0])
    assert quality_rules.best_threshold(scores, good, bad) == -0.25


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark, small_dir):
    rows = queries.near_copies(spark, small_dir).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text for r in queries.table(spark, small_dir, "documents").collect()}
    marks = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    assert all(int(r.fingerprint, 16) == slow_fingerprint(texts[r.doc_id]) for r in rows)
    component = np.array([r.doc_id for r in rows])
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= simhash.MAX_BITS
    while not np.array_equal(component, lower := np.where(near, component[None, :], component.max()).min(axis=1)):
        component = lower
    assert [r.component_id for r in rows] == component.tolist()


def test_one_near_duplicate_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("apple", "stone", "river")]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2].upper())]
    kept = simhash.distinct_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {(r.doc_id, r.text.lower()) for r in kept} == {(1, texts[0]), (5, texts[1]), (None, texts[2])} and len(kept) == 3


def test_samples_take_the_lowest_hashes_and_each_document_once(spark):
    labels = spark.range(20_000).selectExpr("id doc_id", "IF(id % 10 = 0, 'rare', 'common') label")
    docs = spark.range(60_000).selectExpr("IF(id < 20000, id, 7) doc_id", "concat('text ', IF(id < 20000, id, 7)) text")
    found = samples.labelled_texts(docs, labels.union(labels.where("doc_id = 7")), "label", 300, 500)
    ranked = labels.selectExpr("*", "row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id)) place").where("place <= 250")
    assert len(found) == 500 and set(found) == {(f"text {r.doc_id}", r.label) for r in ranked.collect()}


def test_links_in_crowded_shards_and_across_their_borders(spark):
    chance = np.random.default_rng(5)
    centres = chance.integers(0, 1 << 63, 300).astype(np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (300, 20, 2)).astype(np.uint64)
    marks = np.unique(np.concatenate([centres, (centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2)).ravel()]))
    tree = [simhash.VantageTree(marks, mask, 1, 50) for mask in simhash.section_masks(2)]
    shards = [{int(m): set() for m in marks} for _ in tree]
    homes = [{} for _ in tree]
    for t, own, home in zip(tree, shards, homes):
        for leaf, here, lives in t.shards(marks):
            for mark, at_home in zip(here, lives):
                own[int(mark)].add(leaf)
                if at_home:
                    home[int(mark)] = leaf
    a, b = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3)
    for x, y in zip(marks[a].tolist(), marks[b].tolist()):
        assert any(home[y] in own[x] or home[x] in own[y] for own, home in zip(shards, homes))


def test_near_fingerprints_are_linked_across_a_border_of_shards():
    pairs = np.random.default_rng(1).integers(0, 1 << 63, (2_000, 1)).astype(np.uint64) ^ np.array([0, 7 << 30], np.uint64)
    marks, links = np.unique(pairs), set()
    for mask in simhash.section_masks(2):
        for _, here, lives in simhash.VantageTree(marks, mask, 1, 200).shards(marks):
            links |= {frozenset(link) for link in zip(*(e.tolist() for e in simhash.spanning_links(here, lives, 3)))}
    assert links >= {frozenset(pair) for pair in pairs.tolist()}


def test_shards_do_not_grow_with_the_number_of_fingerprints():
    chance = np.random.default_rng(3)
    for count in (30_000, 300_000):
        marks = chance.integers(0, 1 << 64, count, dtype=np.uint64)
        tree = simhash.VantageTree(marks[::10], simhash.section_masks(2)[0], 1, 300)
        assert max(len(here) for _, here, _ in tree.shards(marks)) < 3 * 10 * 300


def test_a_large_shard_is_cut_without_losing_links(monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", 100)
    chance = np.random.default_rng(4)
    marks = chance.integers(0, 1 << 64, 2_000, dtype=np.uint64)
    for _ in range(3):
        marks = np.unique(np.concatenate([marks, marks[:700] ^ (np.uint64(1) << chance.integers(0, 64, 700).astype(np.uint64))]))
    links = [simhash.shard_links(marks, np.ones(len(marks), bool), mask, 1, 3) for mask in simhash.section_masks(2)]
    a, b = (np.searchsorted(marks, np.concatenate(side)) for side in zip(*links))
    assert (np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3).sum() > 2 * len(marks)

    def components(a, b):
        root = np.arange(len(marks))
        while True:
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            if np.array_equal(before, root):
                return root.tolist()

    assert components(a, b) == components(*np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3))


def test_pipeline_keeps_the_columns_until_documents_are_packed(spark, small_dir):
    import corpus_pipeline

    documents = queries.table(spark, small_dir, "documents")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == documents.columns
    assert 0 < docs.count() < documents.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_chances_do_not_depend_on_how_a_text_is_laid_out(monkeypatch):
    chance = np.random.default_rng(4)
    emissions = [chance.normal(size=n) * 2 for n in (5, 0, 700, 64, 65, 1)]
    model = toxicity.Model(follow=np.array([[1.5, -1.0], [-0.5, 1.0], [0.3, -0.3]]))
    cut = model.chances(emissions)
    monkeypatch.setattr(toxicity, "CHAIN", 1_000)
    for a, b in zip(cut, model.chances(emissions)):
        assert np.allclose(a, b)


def test_toxicity_of_a_full_sample_with_many_accidental_words():
    """2,500 documents of each label, with so many rare words that some occur in several toxic ones alone."""
    chance = np.random.default_rng(5)
    rare = [f"{a}{b}{c}" for a in "bcdfgklmnprst" for b in ("arom", "elin", "iput", "oska", "umer", "yfal") for c in range(150)]

    def text(toxic: bool) -> str:
        words = list(chance.choice(rare, 40))
        if toxic:
            words[9:9] = ["you", str(chance.choice(["zorgling", "blargface", "snirk"])), "fool"]
        return " ".join(words)

    model = toxicity.train([(text(label), int(label)) for label in (True, False) for _ in range(2_500)])
    scores = [np.array([model.score(c) for c in model.token_chances([text(label).split() for _ in range(400)])]) for label in (True, False)]
    assert (scores[0] >= toxicity.TOXIC_FROM).mean() >= 0.9 and (scores[1] < toxicity.TOXIC_FROM).mean() >= 0.95


ARTICLE = "<article><h1>Of rivers</h1><p>Rivers run to the sea.</p>{}<p>And so the story ends here.</p></article>"


@pytest.mark.parametrize("part, kept", [
    ('<svg class="i" />', []), ("<svg><text>no</text></svg>", []), ("<title-card>A card</title-card>", ["A card"]),
    ('<p class="advert">Buy it now</p>', []), ("<p class=advert>Buy it now", []), ("<ul><li class='ad'>Buy<li>Fine</ul>", ["Fine"]),
    ('<p>Keep <span class="ad">buy <span>it</span> now</span> this</p>', ["Keep this"]),
])
def test_parts_of_an_article(part, kept):
    assert html_text.main_text(ARTICLE.format(part)).split("\n\n") == [
        "Of rivers", "Rivers run to the sea.", *kept, "And so the story ends here."]


@pytest.mark.parametrize("part", ['<a "', '<a ">" ', "<!", "</", "<p class=\"", '<head><link "', "<div></ul>", "<svg "])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    html_text.main_text(part * (500_000 // len(part)))
    assert time.process_time() - start < 3


def test_pages_with_missing_and_repeated_rows(spark):
    page = ARTICLE.format("")
    pages = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (None, None, None, None), (2, None, "", "x")],
                                  "page_id BIGINT, url STRING, html STRING, text STRING")
    found = html_text.extract(pages).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 0), (1, 62), (1, 62), (2, 0)]
    assert all(len(r.text) == r.n_chars for r in found) and html_text.extract(pages.limit(0)).collect() == []
