"""Text operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslift.llm import jaccard, mixing, page_text, pieces, repeats, shards, token_codes, toxicity

SCHEMA = "doc_id long, text string, source string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, and empty, null, short and long ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(130))
    out = [None, "", " ", "\n\t", "one", "One", "a b  c", "<|endoftext|> it's", "a <|endoftext|> b<|endoftext|>c", "  two spaces", "日本語 😀\u00a0 é ▁ x ", "a b\nc.\nD\n\nE \nf, g\n"]
    for i in range(30):
        own = [word() for _ in range(rng.choice([3, 40, 200]))]
        out.append(" ".join(own))
        if i % 5 == 0:
            out += [" ".join(own), " ".join([*own[:-1], "changed"]), " ".join(own) + " " + passage, passage[3:] + " x"]
    return [*out, " ".join(word() for _ in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_similar_documents(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    first = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
        if all(first[first[i]] == first[i] for i in first):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: (len(s), first[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_remove_repeats(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in data:
        for k in range(len(t) - 399):
            seen[t[k : k + 400]] = seen.get(t[k : k + 400], 0) + 1
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (bytes(found[i].kept), found[i].n_removed, found[i].n_spans) == (
            kept, int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        )


def test_only_segments_around_shared_anchors_are_kept(spark, monkeypatch):
    """Made-up texts of random letters, two of which share a passage."""
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = letters(300)
    docs = spark.createDataFrame([(i, letters(4000) + (shared if i < 2 else "")) for i in range(20)], "doc_id long, text string")
    tables = {}
    save = repeats.saved
    monkeypatch.setattr(repeats, "saved", lambda df, name: tables.setdefault(name, save(df, name)))
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs, length=100).collect()}
    assert removed == {i: 300 if i < 2 else 0 for i in range(20)}
    kept = tables["segments"]
    assert {r.doc_id for r in kept.select("doc_id").distinct().collect()} == {0, 1} and kept.count() < 40


def test_segments_around_a_very_common_anchor_are_spread_over_tasks(spark, monkeypatch):
    """Made-up copies of one text, too short for a second anchor."""
    text = "".join(random.Random(5).choices("abcdefgh ", k=400))
    rows = spark.sparkContext.parallelize([(i, text) for i in range(801)], 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tables = {}
    save = repeats.saved
    monkeypatch.setattr(repeats, "saved", lambda df, name: tables.setdefault(name, save(df, name)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert removed == dict.fromkeys(range(801), 400)
    written = [r["count"] for r in tables["segments"].groupBy(F.input_file_name()).count().collect()]
    assert sum(written) == 801 and max(written) < 200


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    """Made-up words: shared passages of 51 short words go; 50 words, and two shorter passages side by side, stay."""
    rng = random.Random(5)
    some = lambda n, size=5: " ".join("".join(rng.choices("abcdefghij", k=size)) for _ in range(n))
    short, tiny, fifty, left, right = some(51), some(51, 1), some(50), some(30), some(30)
    own = [some(20) for _ in range(12)]
    rows = [
        f"{own[0]} {short} {own[1]}", f"{own[2]} {short} {own[3]}", f"{own[4]} {tiny} {own[5]}", f"{tiny} {own[6]}",
        f"{own[7]} {fifty}", f"{fifty} {own[8]}", f"{left} {right}", f"{own[9]} {left}", f"{right} {own[10]}", f" {short}\n", "", None,
    ]
    kept = [[own[0], own[1]], [own[2], own[3]], [own[4], own[5]], [own[6]], *([r] for r in rows[4:9]), None, [""], None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert 9 not in found and found.pop(11) is None
    assert {i: t.split() for i, t in found.items()} == {i: " ".join(k).split() for i, k in enumerate(kept) if k}


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    start = 0
    found = {r.doc_id: r for r in token_codes.read_token_files(spark, token_codes.write_token_files(docs, path, 0)).collect()}
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([0, 7, 255, 256, 50_000, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    codes = token_codes.Codes(token_codes.pack(ids))
    assert (codes.all() == ids).all() and [codes[i] for i in range(0, 5000, 37)] == ids[::37].tolist()
    assert len(token_codes.Codes(token_codes.pack(ids[:0]))) == 0


def test_pieces_match_the_library_and_read_back(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = pieces.decode_ids(pieces.encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.piece_ids for r in rows} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in rows)


def test_long_words_are_encoded_like_short_ones():
    """Made-up words of up to 100,000 characters, after one space and after two."""
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.transducer(path), SentencePieceProcessor(model_file=path)
    long = "".join(random.Random(2).choices("abcdeé", k=100_000))
    texts = [f"a{space}{long[:n]}" for space in (" ", "  ") for n in (60, 70, 100_000)]
    found = [ids for part in model.encode_column(pa.array(texts)) for ids in part.to_pylist()]
    assert found == [library.encode(t) for t in texts]


def test_tried_pairs_of_pieces_take_fixed_room(monkeypatch):
    """Pairs drawn at random, first with a slot for each and then with four slots for all."""
    lattices = pieces.PieceTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).lattices
    room = lattices.pairs.nbytes
    left, right = np.random.default_rng(6).choice(list(lattices.pieces), (2, 3000))
    name = lattices.pieces
    expected = [lattices.model.merged(name[a] + name[b]) == [name[a], name[b]] for a, b in zip(left.tolist(), right.tolist())]
    for slots in (None, 4):
        if slots:
            monkeypatch.setattr(pieces, "_PAIRS", np.uint64(slots - 1))
        for _ in range(2):
            assert lattices.may_follow(left, right).tolist() == expected
    assert lattices.pairs.nbytes == room


def test_ids_that_are_no_text():
    model = pieces.transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.decode_column(pa.array([[model.bytes[0xC3]], None, [], [model.bytes[65]]], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", "", "", "A"]


def test_shards_are_even_gapless_and_repeatable(docs, texts):
    found = shards.shuffle_into_shards(docs, ["doc_id"], 7).collect()
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(found) == sorted(shards.shuffle_into_shards(docs.repartition(2), ["doc_id"], 7).collect())
    assert shards.shuffle_into_shards(docs.limit(0), ["doc_id"], 7).count() == 0


def test_mix_comes_near_its_targets(docs):
    rows = docs.select(F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size"), F.lit(1.0).alias("quality"))
    found = mixing.mix_sources(rows, (5, 2, 1)).toPandas()
    found["taken"] = found["size"] * found["copies"]
    sources = found.groupby("source", dropna=False).agg({"size": ["sum", "max"], "target": "first", "taken": "sum"})
    assert abs(sources["target"]["first"].sum() - 1.5 * found["size"].sum()) < 1
    assert (abs(sources["taken"]["sum"] - sources["target"]["first"]) <= sources["size"]["max"] / 2 + 1).all()
    assert found.copies.max() <= 2


def test_article_text_of_a_made_up_page(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies, as everyone does.</div><article><h1>A  title</h1>"
        "<p>First &amp; <b>fore</b>most,\n a text.<p>Second<br>line.</article><div id=comments><p>Nice, really nice.</div>"
        "<footer>&copy; us</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>Only this, no more.", "x")], "id int, html string, text string")
    found = {r.id: (r.text, r.n_chars) for r in page_text.extract_text(pages, ["id"]).collect()}
    assert found[1][0] == "A title First & foremost, a text. Second line."
    assert found[2] == found[3] == ("", 0) and found[4][0] == "Only this, no more."


#: Made-up paragraphs of a story.
STORY = [f"Paragraph {i} of the story, which is long enough, tells what happened. Then it goes on, and it ends here." for i in range(4)]


@pytest.mark.parametrize(
    "page",
    [
        "<body class='no-sidebar'><article>{}</article></body>",
        "<body><div class='content has-sidebar'><article>{}</article></div></body>",
        "<body><div class='sidebar-layout'><div>{}</div></div><div class='footer'>Our address.</div></body>",
        "<body><form id='aspnetForm'><div class='menu'><p>Home, news.</p></div><div>{}</div></form></body>",
        "<body><form><main><div class='post comments-open'>{}</div></main></form></body>",
    ],
)
def test_names_of_a_wrapper_do_not_hide_the_article(page):
    """Made-up pages whose outer elements are named like what lies beside an article."""
    replies = "<div id='comments'>" + "<article><p>I read it all, and I liked it, really. Thank you, all of you.</p></article>" * 20 + "</div>"
    story = "".join(f"<p>{p}</p>" for p in STORY)
    assert page_text.main_text(page.format(story)) == " ".join(STORY)
    assert page_text.main_text(page.format(story + replies)) == " ".join(STORY)


def test_long_blocks_do_not_push_out_short_ones():
    """Made-up pages: paragraphs beside a very long quotation, and headings and a list between paragraphs."""
    paragraph = "Some words of a story, told at length. " * 5
    quotation = "Somebody said a lot, and said it well. " * 80
    blocks = [f"<p>{paragraph}</p>"] * 3 + [f"<blockquote>{quotation}</blockquote>"] + [f"<p>{paragraph}</p>"] * 3
    expected = " ".join([paragraph.strip()] * 3 + [quotation.strip()] + [paragraph.strip()] * 3)
    assert page_text.main_text(f"<div>{''.join(blocks)}</div><div>Our address.</div>") == expected
    parts = ["A title", paragraph.strip() * 3, "What came next", paragraph.strip() * 3, "one", "two", "The end"]
    page = "<div><h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><h6>{}</h6></div><div>Our address.</div>"
    assert page_text.main_text(page.format(*parts)) == " ".join(parts)


def test_ratios_choose_the_text_on_marked_pages_too():
    """Made-up pages: a story in a plain element beside marked teasers, and an advert and a menu within main."""
    story = "".join(f"<p>{p}</p>" for p in STORY)
    teasers = "<article class='card'><h3><a href='/x'>Other news</a></h3><p>A few words.</p></article>" * 6
    for page in (f"<div>{story}</div>{teasers}", f"{teasers}<div>{story}</div>", f"<main><div>{story}</div><div>{teasers}</div></main>"):
        assert page_text.main_text(page) == " ".join(STORY)
    menu = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul>"
    page = f"<main>{menu}<div>Buy shoes!</div><h1>A title</h1>{story}{menu}<div>Buy hats!</div></main>"
    assert page_text.main_text(page) == " ".join(["A title", *STORY])


@pytest.mark.parametrize(
    "part,text",
    [
        ("<h2 id='related-work'>Related work</h2>", "Related work"),
        ("<section id='social-impact'><p>It changed a lot, as many say. Others disagree.</p></section>", "It changed a lot, as many say. Others disagree."),
        ("<p class='search'>We looked for it, and we found it.</p>", "We looked for it, and we found it."),
        ("<ul><li><a href='/1'>The first source</a><li><a href='/2'>The second source</a></ul>", "The first source The second source"),
        ("<p title=it's>It is here, and it stays.</p>", "It is here, and it stays."),
        ("<div class='share-buttons'>Share this, now!</div>", ""),
        ("<div id='comments'><p>Nice, really nice.</p></div>", ""),
    ],
)
def test_parts_of_an_article(part, text):
    """Made-up articles with a part in the middle whose markup could be mistaken, and with one that isn't text."""
    page = f"<nav>Home</nav><article><p>{STORY[0]}</p><p>{STORY[1]}</p>{part}<p>{STORY[2]}</p></article><footer>Us</footer>"
    assert page_text.main_text(page) == " ".join(t for t in (*STORY[:2], text, STORY[2]) if t)


def test_toxicity_of_unseen_texts(spark):
    """Made-up words; every toxic text holds one of two marked words."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["zzyxgrr", "Qwurmble"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = table.where("doc_id % 3 > 0")
    model = toxicity.train(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    unseen = toxicity.score_texts(table.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in unseen]) > 0.95
    odd = toxicity.score_texts(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score < 0.5 for r in odd)
    nothing = toxicity.train(seen.select("doc_id", "text"), seen.where("toxic = 0").select("doc_id", "toxic"))
    assert max(r.score for r in toxicity.score_texts(seen, nothing).collect()) < 0.01
