"""Word splitting, counting strategies and vocabulary statistics."""

import pytest

from sparktally.operators import text as T


@pytest.fixture()
def docs(spark):
    rows = [(1, "a b a"), (2, "B  a"), (3, "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def as_dict(df):
    return {r.word: r.n for r in df.collect()}


def test_word_count_keeps_case_and_empty_words(docs):
    assert as_dict(T.word_count(docs)) == {"a": 3, "b": 1, "B": 1, "": 2}


def test_document_stats(docs):
    row = T.document_word_stats(docs).collect()[0]
    assert (row.n_documents, row.n_words, row.n_distinct_words) == (3, 7, 4)
    assert row.average_word_length == pytest.approx(0.75)


@pytest.mark.parametrize("k", [1, 2, 3, 7])
@pytest.mark.parametrize("strategy", T.STRATEGIES)
def test_strategies_agree(docs, strategy, k):
    assert as_dict(T.word_count_by_strategy(docs, strategy, k)) == {"a": 3, "b": 1, "B": 1, "": 2}


def test_strategy_agreement_reports_no_mismatch(docs):
    rows = T.strategy_agreement(docs, 3).collect()
    assert {r.strategy for r in rows} == set(T.STRATEGIES)
    assert all(r.n_mismatched_words == 0 and r.n_words == 7 and r.n_distinct_words == 4 for r in rows)


def test_k_below_one_is_rejected(docs):
    with pytest.raises(ValueError):
        T.word_count_by_strategy(docs, "map_keys", 0)


def test_whitespace_and_unicode_stay_inside_words(spark):
    # Made-up lines covering CR, a tab, a no-break space, a decomposed accent and an emoji
    # with a variation selector.
    rows = [(1, "Word word\r"), (2, "x\ty\u00a0z"), (3, "e\u0301 \u2764\ufe0f")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts = as_dict(T.word_count(df))
    assert counts == {"Word": 1, "word\r": 1, "x\ty\u00a0z": 1, "e\u0301": 1, "\u2764\ufe0f": 1}
    lengths = {r.length: r.n_distinct_words for r in T.word_length_distribution(T.word_count(df)).collect()}
    assert lengths == {4: 1, 5: 2, 2: 2}


def test_term_counts_sum_to_spaces_plus_one(spark):
    rows = [(1, "to be or not to be"), (2, " lead and trail "), (3, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    per_doc = {}
    for r in T.term_counts_per_document(df).collect():
        per_doc[r.doc_id] = per_doc.get(r.doc_id, 0) + r.n
    assert per_doc == {i: t.count(" ") + 1 for i, t in rows}


def test_top_words_order_and_ties(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("", 1)], "word string, n bigint")
    rows = T.top_words(counts, 3).collect()
    assert [(r.rank, r.word, r.n) for r in rows] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_word_second_moment(docs):
    row = T.word_second_moment(T.word_count(docs)).collect()[0]
    assert (row.n_words, row.n_distinct_words, row.f2) == (7, 4, 9 + 1 + 1 + 4)
    assert row.normalized_f2 == pytest.approx(15 / 49)


def test_word_pairs_stay_inside_documents(spark):
    rows = [(1, "a a a b"), (2, "a b"), (3, "b"), (4, ""), (5, " a"), (6, None)]
    pairs = T.word_pair_associations(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.first_word, r.second_word): (r.n, r.n_first, r.n_second) for r in pairs} == {
        ("a", "a"): (2, 4, 3), ("a", "b"): (2, 4, 2), ("", "a"): (1, 1, 3)}
    assert {r.second_word: r.lift for r in pairs if r.first_word == "a"} == pytest.approx({"a": 2 * 5 / 12, "b": 2 * 5 / 8})
    assert T.word_pair_associations(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
