import random
from collections import Counter
from decimal import Decimal
from string import ascii_lowercase

import pytest

import cartwright
from cartwright.operators.trigrams import (
    TextIndex,
    find_substring_matches,
    find_most_similar,
    build_postings,
    signatures_of,
    windows_of,
)
from cartwright.plans.loads.generate import ShopGenerator
from cartwright.sources.schema import CUSTOMER, PRODUCT, SEARCH_REQUEST
from tests.metrics import recorded_work
from tests.support import (
    assert_matches_reference_sql,
    collect_multiset,
    data_files,
    write_exports,
    make_df,
    collect_rows,
    utc,
)


def build_text_index(texts_df):
    return TextIndex(
        "id", texts_df, build_postings(texts_df, "id"), windows_of(texts_df, "id")
    )


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return {"store_dir": str(tmp_path_factory.mktemp("trigrams"))}


@pytest.mark.parametrize(
    "needle", ["", "42", "A_B", "%", "\\", "abcd", "LáMPARA", "οδος", "🙂🙂 "]
)
def test_all_product_search_variants_match_literally(
    spark, awkward, awkward_dir, store, needle
):
    expected = sorted(
        row for row in awkward[PRODUCT] if needle.lower() in row[1].lower()
    )[:7]
    options = {"needle": needle, "k": 7}
    assert (
        collect_rows(cartwright.search_products(spark, awkward_dir, **options))
        == expected
    )
    assert (
        collect_rows(cartwright.search_products_ilike(spark, awkward_dir, **options))
        == expected
    )
    indexed_df = cartwright.search_products_indexed(
        spark, awkward_dir, **options, **store
    )
    assert collect_rows(indexed_df) == expected


@pytest.mark.parametrize("needle", ["", "ab", "CUSTOMER", "u🙂@", "_b%", "nowhere"])
def test_indexed_email_search_matches_full_scan(
    spark, awkward, awkward_dir, store, needle
):
    matches_df = cartwright.customers_by_email_indexed(
        spark, awkward_dir, needle=needle, **store
    )
    assert collect_multiset(matches_df) == Counter(
        row[1:3] for row in awkward[CUSTOMER] if needle in row[2]
    )


@pytest.mark.parametrize("tried", [0, 1000])
def test_finds_all_substrings_of_any_length(spark, monkeypatch, tried):
    monkeypatch.setattr("cartwright.operators.trigrams.MAX_TRIED_TERMS", tried)
    texts = [
        "",
        "ab",
        "ab" * 10,
        "the quick 🙂 brown fox\njumps",
        "the quick 🙂 brown fix",
    ]
    texts.append("🙂" * 50 + "a text that is long enough to be cut into pieces " * 2)
    terms = {
        text[start:end]
        for text in texts
        for start in range(len(text))
        for end in range(start, len(text) + 1)
    }
    terms |= {term + "a" for term in terms} | {"b" + term for term in terms}
    texts_df = make_df(spark, "id long, text string", list(enumerate(texts)))
    terms_df = make_df(spark, "term string", [(term,) for term in terms])
    assert collect_multiset(
        find_substring_matches(terms_df, build_text_index(texts_df))
    ) == Counter(
        (term, text_id)
        for term in terms
        for text_id, text in enumerate(texts)
        if term in text
    )


def test_slice_pruning_preserves_exact_top_k_matches(spark):
    def extract_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    texts = {
        n: f"{n * 7919 % 4096:012b}"[n % 5 :] + "xyz" * (n > 390) for n in range(400)
    }
    terms = ["0001011100", "11111", "0101xyz", "1xyz", "qqq", "000q111", "0110q1001"]
    expected = Counter()
    for term in terms:
        term_trigrams = extract_trigrams(term)
        scored = sorted(
            (-len(term_trigrams & extract_trigrams(text)), text_id)
            for text_id, text in texts.items()
        )
        for position, (negated_overlap, text_id) in enumerate(scored[:4], 1):
            if -2 * negated_overlap >= len(term_trigrams):
                expected[
                    term, text_id, -negated_overlap, len(term_trigrams), position
                ] = 1
    texts_df = make_df(spark, "id long, text string", list(texts.items()))
    terms_df = make_df(spark, "term string", [(term,) for term in terms])
    matches_df = find_most_similar(
        terms_df,
        build_text_index(texts_df),
        signatures_of(texts_df, "id", 4),
        k=4,
        first_slice=6,
    )
    assert collect_multiset(matches_df) == expected


def test_default_and_ilike_searches_both_match_uppercase_i(spark, tmp_path):
    product = (1, "LÁMPARA IRIS", "Hogar", Decimal(1))
    data_dir = write_exports(tmp_path, {PRODUCT: [product]})
    for search in (cartwright.search_products, cartwright.search_products_ilike):
        for needle in ("iris", "IRIS"):
            assert collect_rows(search(spark, data_dir, needle=needle)) == [product]


@pytest.mark.parametrize(
    "job", [cartwright.customers_by_email_indexed, cartwright.search_products_indexed]
)
def test_selective_search_skips_most_postings_and_rows(spark, tmp_path, warehouse, job):
    generator = ShopGenerator(spark)
    row_count = 40_000
    generator.customers(row_count).write.parquet(
        str(tmp_path / "shop_customer.parquet")
    )
    generator.products(row_count).write.parquet(str(tmp_path / "shop_product.parquet"))
    job(spark, str(tmp_path), store_dir=warehouse.root)
    with recorded_work(spark) as metrics:
        matches = job(
            spark, str(tmp_path), store_dir=warehouse.root, needle="31415"
        ).collect()
    assert len(matches) == 1 and metrics.rows_read < row_count / 4


def test_email_searches_can_use_streaming_trigram_index(spark, awkward_dir, warehouse):
    for job in (cartwright.customers_by_email_indexed, cartwright.batch_email_search):
        matches_df = job(spark, awkward_dir, store_dir=warehouse.root, live=True)
        assert_matches_reference_sql(job, matches_df, awkward_dir)
    assert not warehouse.exists("email_trigrams")


def test_fuzzy_search_shuffle_scales_linearly_with_name_length(
    spark, tmp_path, as_if_large
):
    def measure_shuffle_bytes(name_length):
        rng = random.Random(name_length)
        now = utc("2026-01-01T00:00")
        names = [
            "".join(rng.choices(ascii_lowercase, k=name_length)) for _ in range(40)
        ]
        tables = {
            PRODUCT: [(n, name, "", Decimal(1)) for n, name in enumerate(names)],
            SEARCH_REQUEST: [
                (n, now, "product_name", f"{names[n][:20]}!") for n in range(40)
            ],
        }
        data_dir = write_exports(tmp_path / str(name_length), tables)
        store_dir = str(tmp_path / f"store{name_length}")
        with recorded_work(spark) as metrics:
            assert (
                cartwright.fuzzy_product_search(
                    spark, data_dir, store_dir=store_dir
                ).count()
                == 40
            )
        files_before = data_files(store_dir)
        cartwright.batch_product_search(spark, data_dir, store_dir=store_dir)
        assert data_files(store_dir) == files_before
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(1600) < 5 * measure_shuffle_bytes(400)


@pytest.mark.parametrize(
    "job", [cartwright.batch_product_search, cartwright.fuzzy_product_search]
)
def test_shuffle_scales_linearly_with_request_and_product_counts(
    spark, tmp_path, as_if_large, job
):
    def measure_shuffle_bytes(product_count):
        rng = random.Random(product_count)
        now = utc("2026-01-01T00:00")
        prefixes = rng.choices(["lampara", "camiseta", "cuaderno"], k=product_count)
        names = [
            f"{prefix} {''.join(rng.choices(ascii_lowercase, k=12))}"
            for prefix in prefixes
        ]
        needles = [name[2:] for name in names[::8]] + [
            f"{name[2:-1]}!" for name in names[1::8]
        ]
        tables = {
            PRODUCT: [(n, name, "", Decimal(1)) for n, name in enumerate(names)],
            SEARCH_REQUEST: [
                (n, now, "product_name", needle) for n, needle in enumerate(needles)
            ],
        }
        with recorded_work(spark) as metrics:
            matches = job(
                spark, write_exports(tmp_path / str(product_count), tables)
            ).collect()
        assert len({row.needle for row in matches}) == product_count // 8
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(8000) < 5 * measure_shuffle_bytes(2000)
