"""Corpus operators against plain versions, on small rows with odd ones among them."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from fiscalspark.llm import ann, byte_bpe, html_text, line_dedup, lm_score, packing, simhash, token_counts, word_cache
from fiscalspark.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, fingerprint string, component_id string, key string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
ODD = [None, "", "  ", "one", "Don't stop, é🙂 x  y\n\n z \t q  r <|endoftext|> 12,5.", "a" * 5000, "word " * 3000, "\x1c . \x1c,", " lead"]
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None, "clash") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + str(chance.randrange(50)) for _ in range(n))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 400)
    texts = ODD + [base, base, base + " end", base.replace("alpha1 ", "x "), base.upper()] + [prose(s, 60) for s in range(2, 30)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    kept = simhash.keep_one_of_each(docs_of(spark, texts).union(docs_of(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs_of(spark, []).columns
    clashing = docs_of(spark, texts).selectExpr("*", "1 AS kept_id", "2 AS kept_repeated")
    assert simhash.keep_one_of_each(clashing).count() == len(set(group))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_links_find_every_distance(spark, max_bits):
    flips = [sum(1 << b for b in random.Random(n).sample(range(64), n)) for n in range(8)] + [1 << 63, 1 << 31, 1 << 32]
    rows = [(i, f - (1 << 64 if f >> 63 else 0)) for i, f in enumerate(dict.fromkeys(flips))]
    prints = spark.createDataFrame(rows, "node long, fingerprint long")
    want = {(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) % 2**64).bit_count() <= max_bits}
    assert {tuple(sorted(r)) for r in simhash.fingerprint_links(prints, max_bits).collect()} == want


@needs_tokenizers
def test_byte_bpe_round_trip_and_library(spark):
    import tiktoken

    ranks_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_file), special_tokens={})
    texts = ODD + [prose(3, 50)]
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs_of(spark, texts), ranks_file), ranks_file).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["data"]).decode() == text


@needs_tokenizers
@pytest.mark.parametrize("text", ["\u4e2d\u6587\uff0c\u5b57\u3002" * 200, "don't,stop'll re-re 12.5%x\u00b2.a\u0301b " * 60, "it's'd 'x'" * 100])
def test_parts_of_long_texts_have_the_same_tokens(monkeypatch, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    parts = list(word_cache.segments_of(text, 7))
    assert "".join(parts) == text and len(parts) > 20
    assert [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids] == tokenizer.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_counts_and_packing_equal_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = ODD + [prose(s, 40 * s) for s in range(1, 12)]
    sizes = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs_of(spark, texts), path).collect()}
    assert [counts[i] for i in range(len(texts))] == sizes
    rows = packing.pack_documents(docs_of(spark, texts), path, capacity=512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert sum(r["length"] for r in rows) == sum(sizes) + len(texts)
    assert packing.pack_documents(docs_of(spark, []), path).count() == 0


def test_children_keep_every_document():
    chance = random.Random(5)
    sizes = [chance.randrange(1, 100) for _ in range(300)]
    a, b = (packing.best_fit([], chance.sample(range(300), 300), sizes, 100) for _ in "ab")
    for solution in (a, packing.crossover(a, b, sizes, 100, chance), packing.evolve([a, b], sizes, 100, 1)):
        assert sorted(i for s in solution for i in s) == list(range(300))
        assert max(sum(sizes[i] for i in s) for s in solution) <= 100


def test_repeated_passage_is_cut_from_later_documents(spark):
    passage = ". ".join(prose(s, 12) for s in range(50, 56)) + ". "
    texts = [prose(60, 30) + ". " + passage + prose(61, 20), prose(62, 9) + ". " + passage + "Tail stays.", prose(63, 40), None, "", "Short. Short. Short."]
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated(docs_of(spark, texts), spans_col="removed").collect()}
    assert [rows[i]["text"] for i in (0, 2, 3, 4, 5)] == [texts[i] for i in (0, 2, 3, 4, 5)]
    (span,) = rows[1]["removed"]
    assert passage.startswith(texts[1][span["start"]:span["end"]]) and span["end"] - span["start"] > 0.8 * len(passage)
    assert rows[1]["text"] == texts[1][:span["start"]] + texts[1][span["end"]:]


def test_repeated_lines_of_short_sentences_are_one_passage(spark):
    lines = [f"{prose(s, 6)}. {prose(s + 10, 5)}.{end}" for s, end in zip(range(80, 86), ["\n", " \n", "\n\n", "\r\n", "\n", "\n"])]
    passage = "".join(lines)
    last = f"{prose(96, 12)}.\n"
    texts = [passage + last + prose(97, 30), f"Own line.\n{passage}{last}Own end of it all.", f"Own start. {passage}{last}Own end of it all."]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs_of(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "Own line.\nOwn end of it all.", 2: "Own start. \nOwn end of it all."}


def test_nearest_vectors_against_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[100:200] = points[100]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [1.0, None] * 4), (905, [1.0])]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in ann.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        hits += len(set(found[q]) & set([i for i in np.lexsort((range(600), far)) if i != q][:10]))
    assert hits >= 0.95 * 300 and set(found) == set(range(0, 600, 20))


def plain_backoff_scores(texts):
    """Every text by the counts that the others have."""
    words = [["", *(t or "").lower().encode().split()] for t in texts]
    pairs = [Counter(zip(w, w[1:])) for w in words]
    every, single = sum(pairs, Counter()), sum(map(Counter, words), Counter())
    for own in pairs:
        total = 0
        for (before, word), n in own.items():
            others = every[before, word] - n
            share = others / max(single[before] - n, 1) if others else 0.4 * max(single[word] - n, 1) / single.total()
            total += n * np.log10(share)
        yield own.total(), total / own.total() if own else None


@pytest.mark.parametrize("block_bytes", [500, 5_000, 32_000_000])
def test_backoff_scores_equal_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", block_bytes)
    texts = ODD + ["a b a b", "a c", "A B", "b c", prose(7, 300), prose(8, 300), prose(7, 300)]
    found = {r["doc_id"]: r for r in lm_score.backoff_scores(docs_of(spark, texts)).collect()}
    for i, (n_words, score) in enumerate(plain_backoff_scores(texts)):
        assert found[i]["n_words"] == n_words
        assert found[i]["score"] == (None if score is None else pytest.approx(score))
    assert lm_score.backoff_scores(docs_of(spark, [])).count() == 0
    twice = lm_score.backoff_scores(docs_of(spark, ["a b"]).union(docs_of(spark, ["a b"]))).collect()
    assert [(r["n_words"], r["score"]) for r in twice] == [(4, pytest.approx(0))]  # each row is certain, given the other


def test_words_of_equal_short_digest_are_counted_apart(spark):
    seen = {}
    for word in map("w{}".format, range(1_000_000)):
        other = seen.setdefault(xxhash.xxh32_intdigest(word), word)
        if other != word:
            break
    texts = [f"a {word}", f"a {other} b {other}", f"b {other} a c"]
    found = {r["doc_id"]: r["score"] for r in lm_score.backoff_scores(docs_of(spark, texts)).collect()}
    assert [found[i] for i in range(3)] == [pytest.approx(score) for _, score in plain_backoff_scores(texts)]


def test_article_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav><div class='content'>"
            "<h1>Head &amp; line</h1><p>First  <b>bo</b>ld\n text.<p>Second.</div><div class='comments'><p>Reader says</p></div>"
            "<aside>Side</aside><footer>&copy;</footer></body></html>")
    rows = [(1, "http://h.example/1", page), (2, None, None), (3, "http://h.example/2", ""), (4, "http://h.example/3", "<p>loose")]
    found = {r["page_id"]: r for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == "Head & line\nFirst bold text.\nSecond."
    assert (found[2]["text"], found[3]["text"], found[4]["text"]) == ("", "", "loose")
    assert found[1]["n_chars"] == len(found[1]["text"])


def article_texts(spark, bodies):
    rows = [(i, f"http://h.example/{i}", f"<html>{body}</html>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r["text"] for r in html_text.main_text(pages).orderBy("page_id").collect()]


def test_article_in_several_containers_stays_whole(spark):
    a, b, c = (prose(s, 40) for s in (70, 71, 72))
    split = f"<body><div class=top><a href=x>Home</a></div><main><section id=intro><p>{a}</section><section id=history><p>{b}<p>{c}</section></main></body>"
    assert article_texts(spark, [split] * 2) == [f"{a}\n{b}\n{c}"] * 2
    lead = f"<body><div class=page><div class=lead>{a}</div><div class=content><p>{b}<p>{c}</div></div></body>"
    assert article_texts(spark, [lead]) == [f"{a}\n{b}\n{c}"]
    heading = f"<body><div class=top><a href=x>Home</a></div><h1>Title</h1><div class=content><p>{a}<p>{b}<p>{c}</div></body>"
    assert article_texts(spark, [heading]) == [f"Title\n{a}\n{b}\n{c}"]


def test_classes_that_only_mention_a_sidebar_keep_their_text(spark):
    text = prose(73, 40)
    beside = "<div class='site-footer'><p>Foot</div><div id=sidebar-2><p>Side</div><ul class='x comments'><li>Reader says</ul>"
    for opening in ("<body class='home has-sidebar'><div>", "<body class=sidebar><div>", "<body><div class='content with-sidebar'>",
                    "<body><article class='comments-open'>", "<body><main id=main class=widget>"):
        assert article_texts(spark, [f"{opening}<p>{text}{beside}"]) == [text]


def test_article_inside_a_form_but_not_its_controls(spark):
    a, b = prose(74, 40), prose(75, 30)
    page = f"<body><form id=aspnetForm><select><option>One</select><label>Search</label><input value=x><div><p>{a}<p>{b}</div><button>Go</button></form></body>"
    search = f"<body><form><p>Find something</p></form><div><p>{a}<p>{b}</div></body>"
    assert article_texts(spark, [page, search]) == [f"{a}\n{b}"] * 2


def test_short_last_part_in_another_container_is_kept(spark):
    a, b = prose(76, 200), prose(77, 6)
    page = f"<body><div class=top><a href=x>Home</a></div><div class=one><p>{a}</div><div class=two><p>{b}</div>"
    assert article_texts(spark, [page]) == [f"{a}\n{b}"]


def test_text_that_other_pages_repeat_is_left_out(spark):
    texts = [prose(s, 50) for s in range(300, 304)]
    pages = [f"<body><div class=a><p>{t}</div><div class=b><p>Made by the people of this place.</div>" for t in texts]
    assert article_texts(spark, pages) == texts


def test_title_in_the_header_of_a_post(spark):
    text = prose(78, 40)
    page = f"<body><header><p>Site</p></header><div class='post'><header><h1>Title</h1></header><p>{text}</div>"
    assert article_texts(spark, [page]) == [f"Title\n{text}"]


@pytest.mark.parametrize("name", ["comment-thread", "reader-comments", "ad-slot", "newsletter-signup", "site-footer", "commentList"])
def test_names_of_things_beside_the_article(spark, name):
    text = prose(79, 40)
    assert article_texts(spark, [f"<body><div class=page><p>{text}</p><div class='{name}'><p>{prose(80, 60)}</div></div>"]) == [text]


def test_tags_end_as_in_browsers(spark):
    text = prose(81, 20)
    pages = [f"<body><p><img alt=\"a 5\" screen\">{text}", f"<body><p><a title='x > y' rel = \"a>b\">{text}</a> and so on", f"<!--><body><p>{text}<!-- open <p>no", f"<p>{text}<b x='"]
    assert article_texts(spark, pages) == [text, f"{text} and so on", text, text]


@pytest.mark.parametrize("bad", ['<a "', "<a x='", "<!", "<a ", "<div>", "</b>", "<script></script", "<div class=x></p>", "&", "<p><b>"])
def test_time_grows_with_the_length_of_the_page(bad):
    def seconds(n):
        start = time.process_time()
        html_text.text_within(html_text.blocks_of(bad * n), None)
        return time.process_time() - start

    assert seconds(200_000) < 10 * seconds(50_000) + 0.5


def test_spelling_of_bytes_is_unique():
    assert len(set(byte_bpe.byte_characters())) == 256
    assert hashlib.sha256("".join(byte_bpe.byte_characters()[33:127]).encode()).digest() == hashlib.sha256(bytes(range(33, 127))).digest()
