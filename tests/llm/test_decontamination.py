import random
from collections import Counter

from cartwright.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    remove_contaminated_passages,
)
from cartwright.llm.queries import benchmark_overlap
from cartwright.llm.tables import SCHEMAS
from tests.llm.support import (
    write_corpus,
    document_rows,
    make_documents_df,
    edge_case_texts,
    random_text,
)
from tests.support import assert_matches_reference_sql, collect_multiset, make_df

QUESTION = random_text("question", 13)


def make_benchmark_df(spark, texts):
    return make_df(spark, SCHEMAS["benchmark"], enumerate(texts))


def test_overlap_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_reference_sql(
        benchmark_overlap, benchmark_overlap(spark, sample_dir), sample_dir
    )


def test_overlap_matches_reference_sql_on_edge_cases(spark, tmp_path, as_if_large):
    rng = random.Random(7)
    long_item = random_text("item", 40).split()
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[20:])),
        (3, "É_x"),
        (3, "so so so"),
    ]
    items += [(4, None), (5, "?!"), (None, "no id"), (6, QUESTION), (6, QUESTION)]

    def random_passage():
        start = rng.randrange(30)
        excerpt = ", ".join(long_item[start : start + rng.randrange(10, 20)]).upper()
        return rng.choice(
            [excerpt, "É x", "é x", "so so", "no-id", QUESTION, random_text(start, 300)]
        )

    texts = [
        "\n".join(random_passage() for _ in range(rng.randrange(5))) for _ in range(80)
    ]
    rows = [*enumerate(texts), *edge_case_texts(), *[(None, QUESTION)] * 2]
    corpus_dir = write_corpus(tmp_path, documents=document_rows(rows), benchmark=items)
    assert_matches_reference_sql(
        benchmark_overlap, benchmark_overlap(spark, corpus_dir), corpus_dir
    )


def test_drops_documents_at_five_percent_overlap_across_multiple_passes(spark):
    at_threshold, below_threshold = (
        f"{random_text('rest', length)} {QUESTION}" for length in (247, 248)
    )
    docs = make_documents_df(
        spark,
        [(1, at_threshold), (1, below_threshold), (None, QUESTION), *edge_case_texts()],
    )
    clean_docs = drop_contaminated(
        docs,
        make_benchmark_df(spark, [QUESTION, random_text(1, 17)]),
        hashes_per_pass=2,
    )
    assert clean_docs.dtypes == docs.dtypes
    assert collect_multiset(clean_docs.select("doc_id", "text")) == Counter(
        [(1, below_threshold), *edge_case_texts()]
    )


def test_removes_contaminated_passages_and_preserves_other_text(spark):
    filler = "😀 " + random_text("filler", 400)
    rows = [
        (1, f"{filler} ({QUESTION.upper()})\n{QUESTION} - {QUESTION}!"),
        *edge_case_texts(),
    ]
    cleaned = remove_contaminated_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, [QUESTION])
    )
    expected = document_rows([(1, f"{filler} ()\n - !"), *edge_case_texts()])
    assert collect_multiset(cleaned.select(cleaned.columns[:5])) == Counter(expected)


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [QUESTION])
        ).collect()
        == []
    )
    flags_df = flag_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert list(map(tuple, flags_df.collect())) == [(1, 13, 0, [], False)]
