"""Duplicate removal against plain versions, on small texts with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brecha.llm import exact_dedup, line_dedup, near_dedup, passage_dedup
from tests.llm import plain

SCHEMA = "doc_id long, text string, content string, digest string, key string"  # with names the operators use


def made_texts(seed, n=60):
    """Made-up texts: copies, near copies, shared lines and passages, empty and null ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    text = lambda k: " ".join(word() for _ in range(k))
    base, line, passage = text(200), "Shared LINE " + text(3), text(40)
    out = [None, "", " \t\n", "one two", "One  two", "aa " * 300, base, base + " ", base.upper()]
    while len(out) < n:
        kind = r.randrange(5)
        if kind == 0:
            words = base.split()
            words[r.randrange(len(words))] = word()
            out.append(" ".join(words))
        elif kind == 1:
            out.append(f"{text(20)}\n {line.lower()}\t\n{text(9)}\n\n{line}")
        elif kind == 2:
            out.append(text(r.randint(1, 50)) + passage + text(r.randint(0, 50)))
        else:
            out.append(text(r.randint(1, 80)))
    return list(enumerate(out))


@pytest.fixture(scope="module")
def rows():
    return made_texts(1)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, "x", "y", None) for d, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.pmod(F.length(t), F.lit(2)).cast("string")])
def test_exact_duplicates(docs, rows, digest):
    expected = plain.exact_groups(rows)
    got = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {d: e[:2] for d, e in expected.items()}
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_digests_of_exact_duplicates(docs, rows):
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: r.text_sha256 for r in got} == {d: e[2] for d, e in plain.exact_groups(rows).items()}


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [(0, ""), (1, "a b")]


def test_shared_lines(docs, rows):
    got = line_dedup.drop_shared_lines(docs, 5).collect()
    assert sorted(map(tuple, got)) == sorted(plain.without_shared_lines(rows, 5))
    assert sum(r.n_dropped for r in got)


def test_passages_of_texts_over_a_megabyte(spark):
    # Made-up text; the repeated passages lie at its start, around the first mebibyte, and at its end.
    r = random.Random(5)
    long = "".join(r.choices("abcdefgh ", k=(1 << 20) + 3_000))
    rows = [(1, long), (2, long[:150] + "-" + long[(1 << 20) - 90:(1 << 20) + 80]), (3, "x" + long[-120:]), (4, long[500:580])]
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == sorted(plain.without_passages(rows, 100))


def test_repeated_passages(docs, rows):
    got = passage_dedup.drop_repeated_passages(docs, 100).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == sorted(plain.without_passages(rows, 100))
    rest = passage_dedup.without_repeated_passages(docs, 100)
    assert rest.schema == docs.schema and rest.count() == len(rows)


def test_passages_with_common_anchors(docs, rows, monkeypatch):
    sizes, divided = [], passage_dedup.divided

    def watched(contexts, length):
        groups, spans = divided(contexts, length)
        sizes.extend(r["count"] for r in groups.groupBy("gram").count().collect())
        return groups, spans

    monkeypatch.setattr(passage_dedup, "MOST_PLACES", 4)
    monkeypatch.setattr(passage_dedup, "divided", watched)
    got = passage_dedup.drop_repeated_passages(docs, 100).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == sorted(plain.without_passages(rows, 100))
    assert sizes and max(sizes) <= 4


def test_near_duplicates(docs, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == plain.near_components(rows, 85)


def test_corpus_drops_near_copies_from_80_percent(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles
    rows = [(1, " ".join(words)), (2, " ".join([*words[:50], "x", *words[51:54], "y", *words[55:]])),
            (3, " ".join([*words[:30], "x", *words[31:60], "y", *words[61:90], "z", *words[91:]]))]
    assert {d: top for d, (_, top) in plain.near_components(rows, 80).items()} == {1: 1, 2: 1, 3: 3}
    assert len({top for _, top in plain.near_components(rows, 85).values()}) == 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_corpus_loses_short_passages(spark):
    r = random.Random(8)
    words = lambda k: " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(k))
    passage, own = " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(50)), [words(60) for _ in range(4)]
    assert 250 < len(passage) < 400
    docs = spark.createDataFrame([(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage}"), (3, own[3])], "doc_id long, text string")
    got = {row.doc_id: row.text for row in corpus_pipeline.drop_passages(spark, docs, "").collect()}
    assert got == {1: f"{own[0]} {own[1]}", 2: own[2], 3: own[3]}


def test_passages_in_a_text_of_several_chunks(spark):
    r = random.Random(9)
    long = "".join(r.choices("abcdefgh ", k=2_500_000))
    rows = [(1, long), (2, "x" * 500 + long[(1 << 20) - 300:(1 << 20) + 300]), (3, long[2_000_000:2_000_399])]
    got = {x.doc_id: (x.n_removed, x.n_spans) for x in passage_dedup.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (600, 1), 2: (1100, 1), 3: (0, 0)}


def test_near_duplicates_within_a_large_family(spark, monkeypatch):
    """Made-up texts on one template: pairs that are alike, but not alike to the rest of the family."""
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=6))
    template, rows = [word() for _ in range(200)], []
    for k in range(0, 600, 2):
        words = list(template)
        for at in r.sample(range(200), 3):
            words[at] = word()
        rows.append((k, " ".join(words)))
        for at in r.sample(range(200), 3):
            words[at] = word()
        rows.append((k + 1, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain.near_components(rows, 85)
    assert len({top for _, top in expected.values()}) > 200
    monkeypatch.setattr(near_dedup, "BLOCK", 20_000)  # several blocks a band
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_texts_that_share_many_bands_move_once(spark, monkeypatch):
    words = [f"w{k}" for k in range(100)]
    texts = [(1, " ".join(words)), (2, " ".join([*words, "x"])), (3, "a b c d e f"), (4, " ".join(["y", *words])), (5, "g h i j k l")]
    members = spark.createDataFrame([(d, len(t.split()) - 4, band, 9, d) for d, t in texts for band in range(20)],
                                    "doc_id long, n_shingles long, band long, hub long, component long")
    moved, written = [], near_dedup.written
    monkeypatch.setattr(near_dedup, "written", lambda df, job: moved.append(written(df, job)) or moved[-1])
    links = near_dedup.links_within_bands(members, spark.createDataFrame(texts, "doc_id long, text string"), 85).collect()
    assert {d for link in links for d in link} == {1, 2, 4}
    assert sorted(r.doc_id for r in moved[-1].collect()) == [1, 2, 3, 4, 5]


def test_empty_table(docs):
    none = docs.limit(0)
    for result in (exact_dedup.exact_duplicates(none), line_dedup.drop_shared_lines(none),
                   passage_dedup.drop_repeated_passages(none), near_dedup.near_duplicates(none)):
        assert result.count() == 0
