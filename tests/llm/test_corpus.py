"""The corpus operators on small rows made up for the tests, against plain versions of the same work."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import (bpe, common, extract, fingerprints, importance, near_duplicates, packing, personal_data, quality,
                            sharding, toxicity)

WORDS = "the harbour keeps small boats warm under grey morning light while gulls argue over bread near old stone steps".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) * (pick.random() < 0.3) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and near-copied texts, with a column whose name operators use too."""
    base = prose(1)
    texts = [None, "", " \n ", "one", base, base, base.replace("harbour", "port", 1), prose(2), prose(3, 30_000), "x" * 50_000]
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)] + [(7, prose(2), None, "s", 0)], DOCS)


def test_codec_equals_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), bpe.WordCodec(bpe.vocabulary(path))
    pick = random.Random(5)
    texts = ["", "ΣΑΣ İ it's 12", "a<|endoftext|>b", "x\x1cy\x85z", "日本 🎉"]
    texts += ["".join(pick.choice("ab'sS .é\n1!ñΣthenaio") for _ in range(50)) for _ in range(3000)]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert codec.encode(text) == want.ids
        assert codec.decode(want.ids) == library.decode(want.ids, skip_special_tokens=False)


def test_packing_keeps_every_token_once(odd):
    codec = bpe.WordCodec(bpe.vocabulary())
    rows = packing.pack_documents(odd.where("doc_id <> 7"), bpe.vocabulary(), capacity=256).collect()
    for doc in odd.where("doc_id <> 7").collect():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == codec.encode(doc.text or "") + [1]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert packing.pack_documents(odd.limit(0), bpe.vocabulary()).count() == 0


def test_minimax_cuts_are_best():
    pick = np.random.default_rng(0)
    for _ in range(200):
        sizes, shards = pick.integers(0, 20, pick.integers(1, 9)), int(pick.integers(1, 5))
        ways = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, len(sizes)))) for c in ways)
        cuts = sharding.minimax_cuts(sizes, shards)
        assert max(sizes[a:b].sum() for a, b in zip(cuts, [*cuts[1:], len(sizes)])) == best


def test_shards_keep_equal_texts_and_have_no_gaps(odd):
    rows = sharding.assign_shards(odd, shards=3).collect()
    assert len(rows) == odd.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id in (4, 5)}) == 1
    assert sharding.assign_shards(odd.limit(0)).count() == 0


def test_near_copies_share_a_class(odd):
    classes = {r.node: r.root for r in near_duplicates.near_duplicate_classes(odd).collect()}
    nodes = {r.doc_id: r.n for r in odd.select("doc_id", near_duplicates.text_node("text").alias("n")).collect()}
    assert classes[nodes[4]] == classes[nodes[6]]
    assert nodes[8] not in classes and nodes[1] not in classes
    assert near_duplicates.near_duplicate_classes(odd.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    half = prose(4, 600).split()
    texts = [" ".join(half), " ".join(half[:400] + prose(5, 200).split()), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    drawn = {r.id: r.samples for r in fingerprints.text_samples(rows, ["id"]).collect()}
    pair = spark.createDataFrame([(drawn[0], drawn[1]), (drawn[2], drawn[3])], "a array<int>, b array<int>")
    near, empty = [r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.3 < near < 0.75 and empty == 1.0


def test_fingerprints_are_as_close_as_their_number_of_bins_allows(spark):
    """Texts with words of very uneven number, against the exact weighted similarity."""
    pick, texts = random.Random(11), []
    for share in [i / 40 for i in range(41)]:
        phrases = [f"{pick.choice(WORDS)}{i} {pick.choice(WORDS)} " * pick.choice([1, 1, 1, 2, 9, 40]) for i in range(150)]
        texts.append(("".join(phrases), "".join(p if pick.random() < share else p.upper() for p in phrases)))

    def pairs(text):
        words = text.split()
        return Counter(zip(words, words[1:] + [None]))

    exact = [sum((pairs(a) & pairs(b)).values()) / sum((pairs(a) | pairs(b)).values()) for a, b in texts]
    rows = spark.createDataFrame([(i, side, t) for i, two in enumerate(texts) for side, t in enumerate(two)], "id int, side int, text string")
    drawn = fingerprints.text_samples(rows, ["id", "side"]).groupBy("id").pivot("side", [0, 1]).agg(F.first("samples"))
    found = {r.id: r.near for r in drawn.select("id", fingerprints.likeness(F.col("0"), F.col("1")).alias("near")).collect()}
    errors = np.array([found[i] - e for i, e in enumerate(exact)])
    assert abs(errors.mean()) < 0.02 and np.sqrt((errors**2).mean()) < 0.06


def test_repeated_lines_keep_their_weight_in_fingerprints(spark):
    """The estimate is near the exact similarity where a few word pairs make up most of the text."""
    line = " ".join(WORDS[:10]) + " "
    texts = [line * 100 + " ".join(f"{own}{i}" for i in range(300)) for own in "abcdef"]
    sets = [Counter(zip(t.split(), t.split()[1:])) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    drawn = fingerprints.text_samples(rows, ["id"])
    pairs = drawn.alias("a").join(drawn.alias("b"), F.col("a.id") < F.col("b.id"))
    found = pairs.select("a.id", F.col("b.id").alias("other"), fingerprints.likeness(F.col("a.samples"), F.col("b.samples")).alias("near"))
    for r in found.collect():
        one, two = sets[r.id], sets[r.other]
        assert abs(r.near - (one & two).total() / (one | two).total()) < 0.2


def test_texts_with_repeated_lines_meet(spark):
    line = " ".join(WORDS[:10]) + " "
    texts = [line * 100 + " ".join(f"{own}{i}" for i in range(100)) for own in "abcdefgh"] + [prose(i) for i in range(20, 60)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame([(t,) for t in texts], "text string"))
    sizes = [r["count"] for r in classes.groupBy("root").count().collect()]
    assert sizes == [8]


def test_pattern_spans_equal_a_plain_search(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    pick = random.Random(3)
    parts = ["1.2.3.4", "300.1.1.1", "a@b.c", ".", "@", " ", "5", "é", "𝒳", "%", "x", "-"]
    texts = ["".join(pick.choice(parts) for _ in range(20)) for _ in range(800)] + ["", "7" * 30_000, "a" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for r in rows.select("id", personal_data.pattern_spans("text").alias("s")).collect():
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, texts[r.id])
                if k == "email" or all(int(x) <= 255 for x in m[0].split("."))]
        assert [tuple(s) for s in r.s if s.kind in plain] == want


def test_terms_that_reveal_a_number_are_removed(spark):
    texts = [f"{a} {b} Wendeline at +1 (017) 555-7713 x{a}" for a in ("Ask", "Call", "Meet") for b in ("old", "new")]
    texts += ["Wendeline, hello", None] + [f"some other text {i}" for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    clean = {r.id: r.t for r in found.select("id", personal_data.redact("text", "spans").alias("t")).collect()}
    assert clean[0] == "Ask old [TERM] at [PHONE] xAsk" and clean[6] == "[TERM], hello" and clean[7] is None


def test_copies_do_not_hide_terms_that_reveal_a_number(spark):
    texts = [f"{a} {b} Wendeline at +1 (017) 555-7713 x{a}" for a in ("Ask", "Call", "Meet") for b in ("old", "new")]
    texts += texts[:1] * 100 + [f"some other text {i}" for i in range(200)]
    terms, _ = personal_data.disclosing_terms(
        spark.createDataFrame([(t,) for t in texts], "text string").withColumn("spans", personal_data.pattern_spans("text")))
    assert "wendeline" in {r.term for r in terms.collect()}


def test_names_far_from_a_number_are_found(spark):
    """Made-up people: a long title stands between name and number; near copies of one text prove nothing."""
    title = "senior inspector of the grey harbour and its many old stone steps by the morning light"
    texts = [f"{prose(i)} Li wendel77 Wendeline, {title}, +1 (017) 555-7713" for i in range(12)]
    copied = prose(50) + " Rarely seen Zanzibar. " + prose(51)
    texts += [f"{copied} +1 (018) 555-1234 {copied} {i}" for i in range(12)] + [f"{title} {prose(i)}" for i in range(100, 400)]
    terms, _ = personal_data.disclosing_terms(
        spark.createDataFrame([(t,) for t in texts], "text string").withColumn("spans", personal_data.pattern_spans("text")))
    found = {r.term for r in terms.collect()}
    assert {"li", "wendel77", "wendeline"} <= found and not found & {"zanzibar", "inspector", "harbour", "the"}


def test_copies_do_not_crowd_out_other_labelled_texts(spark):
    good, poor = [prose(i, 30) for i in range(20)], ["$$ BUY BUY ## NOW | " * 5 + str(i) for i in range(20)]
    rows = spark.createDataFrame([(t, 1) for t in good for _ in range(50)] + [(t, 0) for t in poor], "text string, quality int")
    assert sorted(r.text for r in common.distinct_sample(rows, 40).collect()) == sorted(good + poor)
    field = quality.learn_lines(rows, max_documents=40)
    assert field.label(quality.line_features([good[0]])) == [True] and field.label(quality.line_features([poor[0]])) == [False]


def test_rows_without_a_key_get_fingerprints(spark):
    rows = spark.createDataFrame([(None, prose(1)), (None, prose(2)), (3, prose(3)), (900, prose(4))], "doc_id long, text string")
    found = fingerprints.edited_copies(rows).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 0, 3, 900] and all(r.samples and r.next_samples for r in found)


def test_lexicon_learns_words_and_folds_them(spark):
    rows = [(prose(i, 40) + (" grimbly" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.score(prose(900, 40) + " GRIMBLY") > 0.3 > lexicon.score(prose(901, 40))
    assert lexicon.score("such gr1mbly talk") > 0.3 > lexicon.score("")
    assert toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int")).score("x") < 0.3


def test_counts_of_repeats():
    assert quality.text_counts("a b c a b c d\n\nx\nx") == (9, 9, 0, 1, 6)
    assert quality.text_counts("") == (0, 0, 0, 0, 0)


def test_main_text_leaves_menus_out():
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>A long text, with marks. And more.<p>Ti.</article>"
            "<div class=comments><p>A long reader comment, with marks. Really long.</div><script>'</p>'</script></body>")
    assert extract.main_text(page) == "T & U\nA long text, with marks. And more.\nTi."
    assert extract.main_text("") == ""


def test_main_text_keeps_short_blocks_of_the_article():
    long = "A long paragraph, with marks, and more of them. " * 9
    parts = ["<header><h1>Head</h1></header>", f"<p>{long}</p><p>{long}</p>", "<ul><li>One boat</li><li><a href=x>Two</a> boats</li></ul>",
             "<table><tr><td>7</td><td>grey</td></tr></table>"]
    short = ["One boat", "Two boats", "7", "grey"]
    menu = "<div><ul><li><a href=x>Home</a></li></ul></div>"
    page = f"<body>{menu}<article>{''.join(parts)}</article><div>All rights reserved</div></body>"
    assert extract.main_text(page).split("\n") == ["Head", long.strip(), long.strip(), *short]
    page = f"<body>{menu}<div><div>{''.join(parts[1:])}</div></div><div>All rights reserved</div></body>"
    assert extract.main_text(page).split("\n") == [long.strip(), long.strip(), *short]


def test_names_alone_do_not_hide_the_article():
    inner = "<h2 class='section-header'>Head</h2><p>A long text, with marks. And more.</p><figure><figcaption>A boat</figcaption></figure>"
    want = "Head\nA long text, with marks. And more.\nA boat"
    notice = "<div class='cookie-notice'><p>We use biscuits, of course.</p></div>"
    for around in ("article class='post comments-open'", "div class='site no-sidebar'", "article class=related", "div id=banner",
                   "main role=menu"):
        assert extract.main_text(f"<body>{notice}<{around}>{inner}</{around.split()[0]}></body>") == want
    assert extract.main_text(f"<body><div class=modal><article>{inner}</article></div></body>") == want


LONG = "A long text, with marks, and more of them. " * 8


@pytest.mark.parametrize("name", ["comment-list", "comment-body", "comments-area", "reader-comments", "post-comments", "related-posts",
                                  "site-footer", "sidebar-right", "cookie-bar", "newsletter-signup", "ad-container"])
def test_named_asides_go(name):
    beside = f"<div class='{name}'><p>{LONG}</p></div>"
    assert extract.main_text(f"<body><div><h1>Head</h1><p>{LONG}</p><p>End.</p></div>{beside}</body>") == f"Head\n{LONG.strip()}\nEnd."


def test_only_the_article_counts():
    article, teaser = f"<article><h1>Head</h1><p>{LONG}</p></article>", "<article><p>Read more, of this. And that.</p></article>"
    for around in (f"{article}<div><p>{LONG}</p><p>{LONG}</p></div>", f"{teaser}{article}{teaser}"):
        assert extract.main_text(f"<body>{around}</body>") == f"Head\n{LONG.strip()}"
    short = f"<article><p>One boat.</p></article><div class=thread><p>{LONG}</p></div>"
    assert extract.main_text(f"<body>{short}</body>") == "One boat."


def test_a_header_beside_its_text_holds_the_title():
    page = f"<body><header><p>The site, with a name.</p></header><div><header><h1>Head</h1></header><p>{LONG}</p><p>End.</p></div></body>"
    assert extract.main_text(page) == f"Head\n{LONG.strip()}\nEnd."


def test_gumbel_top_draws_the_share(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") / 1000).alias("w"))
    top = importance.gumbel_top(rows, "w", 0.25, ["doc_id"]).where("selected").agg(F.count("*"), F.min("w")).first()
    assert top[0] == 250 and top[1] > 0.6


def test_one_of_each_group_stays(spark, odd):
    kept = corpus_pipeline.drop_copies(spark, odd, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 7, 8, 9]
    texts = corpus_pipeline.remove_personal_data(spark, odd, "")
    assert texts.columns == corpus_pipeline.COLUMNS and texts.count() == odd.count()
