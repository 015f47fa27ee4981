import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from reeltally.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from reeltally.llm.kernels.seeds import SeedScheme
from reeltally.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
)
from tests.support import to_multiset

# Synthetic benchmark items.
ITEM = generate_text(13, seed=1)
CHINESE_ITEM = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
ITEMS = [
    (7, ITEM),
    (9, ITEM),
    (8, generate_text(9, 2)),
    (6, "word"),
    (5, None),
    (None, CHINESE_ITEM),
]


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize_text(text):
    return regex.findall(r"\p{Han}|[\pL\pM\pN]+", (text or "").casefold())


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def brute_force_overlaps(rows, items):
    for doc_id, text in set(rows):
        doc_tokens, matches_by_span = tokenize_text(text), {}
        for item_id, item_tokens in (
            (item_id, tokenize_text(item)) for item_id, item in items
        ):
            width = min(len(item_tokens), 13)
            for start in range(len(doc_tokens) - width + 1 if width >= 8 else 0):
                for offset in range(len(item_tokens) - width + 1):
                    n_mismatches = sum(
                        doc_tokens[start + i] != item_tokens[offset + i]
                        for i in range(width)
                    )
                    if n_mismatches <= (2 if width == 13 else 0):
                        matches_by_span.setdefault((start, start + width), []).append(
                            (n_mismatches, item_id)
                        )
        for span, matches in matches_by_span.items():
            yield doc_id, *span, *map(min, zip(*matches))


def test_overlaps_match_brute_force(spark, either_scale):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(6, 20)))) for n in range(12)]
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    expected = Counter(brute_force_overlaps(rows, items))
    assert len(expected) > 100
    assert (
        to_multiset(
            find_overlaps(
                create_documents_df(spark, rows), create_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{generate_text(5, n + 9)} {replace_words(ITEM, positions)}")
        for n, positions in enumerate(substitutions)
    ]
    flags = flag_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, ITEMS)
    )
    assert to_multiset(flags) == to_multiset(
        (n, True, 1, 7, 5) if len(positions) == 2 else (n, False, 0, None, None)
        for n, positions in enumerate(substitutions)
    )


def test_only_contaminated_rows_are_dropped(spark, either_scale):
    contaminated_rows = [
        (3, "«" + ITEM.upper().replace(" ", ",\n") + "»"),
        (None, f"so {generate_text(9, 2)}"),
        (51, "他说：" + CHINESE_ITEM.replace("鸟", "鸡，")),
        *((100 + n, ITEM) for n in range(60)),
    ]
    partial_matches = [
        (60, " ".join(ITEM.split()[:7])),
        (61, " ".join(ITEM.split()[7:])),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        *partial_matches,
        (62, replace_words(generate_text(9, 2), [3])),
    ]
    actual = drop_contaminated(
        create_documents_df(spark, clean_rows + contaminated_rows),
        create_benchmark_df(spark, ITEMS),
    )
    assert to_multiset(actual) == to_multiset(create_documents_df(spark, clean_rows))


def test_empty_tables(spark):
    assert flag_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, ITEMS)
    ).isEmpty()
    flags = flag_contamination(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    )
    assert to_multiset(flags) == to_multiset(
        (doc_id, False, 0, None, None) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedScheme(masks=("11101111",))


def test_flags_match_substring_search_on_sample_dataset(spark, medium_dir):
    items = [
        " ".join(tokenize_text(text))
        for (text,) in read_dataset_rows(medium_dir, "benchmark", "text")
    ]
    rows = read_dataset_rows(medium_dir, "documents", "doc_id", "text")
    normalized_rows = ((doc_id, " ".join(tokenize_text(text))) for doc_id, text in rows)
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_rows
    ]
    flags = benchmark_contamination(spark, medium_dir).select("doc_id", "contaminated")
    assert any(is_contaminated for _, is_contaminated in expected) and to_multiset(
        flags
    ) == to_multiset(expected)
