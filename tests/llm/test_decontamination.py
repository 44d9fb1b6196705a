"""Decontamination tests using synthetic benchmark items and corrupted copies of them."""

import random

from lakesmelt.llm import queries
from lakesmelt.llm.cgk import find_best_match_end
from lakesmelt.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal, frame, sample_dir, read_table_rows

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(words, edit_count, rng):
    words = list(words)
    for i in sorted(rng.sample(range(len(words)), edit_count), reverse=True):
        words[i : i + 1] = rng.choice([[], ["zz"], ["zz", words[i]]])
    return words


def test_bit_parallel_edit_distance_is_exact():
    rng = random.Random(0)
    for _ in range(300):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 90))
            for min_length in (1, 0)
        )
        assert find_best_match_end(item, text) == min_edit_distance(item, text)


def test_high_recall_at_edit_threshold_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_words(seed, rng.randint(14, 70)) for seed in range(100)]
    texts = [
        [
            *generate_words(-item_id, 20, "vwxyz"),
            *apply_random_edits(item, len(item) // words_per_edit, rng),
            "end",
        ]
        for words_per_edit in (5, 5, 5, 3)
        for item_id, item in enumerate(items)
    ]
    benchmark_df = frame(spark, ITEM_SCHEMA, *enumerate(map(" ".join, items)))
    result = find_contamination(documents(spark, map(" ".join, texts)), benchmark_df)
    actual = {
        (doc_id, match.item_id, match.edit_distance)
        for doc_id, matches in enumerate(
            collect_ordered_by_id(result, "benchmark_matches")
        )
        for match in matches
    }
    expected = {
        (n, n % 100, min_edit_distance(items[n % 100], text)[0])
        for n, text in enumerate(texts)
    }
    expected = {
        (n, item_id, edits)
        for n, item_id, edits in expected
        if edits <= len(items[item_id]) // 5
    }
    assert actual <= expected
    assert len(actual) >= 0.92 * len(expected)


def test_finds_exact_matches_of_any_length_with_small_blocks(spark):
    sizes = [1, 2, 5, 9, 10, 11, 30, 300]
    items = [(size, generate_text(size, size)) for size in sizes]
    benchmark_df = frame(spark, ITEM_SCHEMA, *items, *items, (7, None), (None, "..."))
    texts = [f"Zz zz:\n{text.upper().replace(' ', ', ')}!" for _, text in items]
    result = find_contamination(
        documents(spark, texts), benchmark_df, SearchConfig(block_bytes=1_000)
    )
    actual = [
        list(map(tuple, matches))
        for matches in collect_ordered_by_id(result, "benchmark_matches")
    ]
    assert actual == [[(0, size, size, 2, 2 + size)] for size in sizes]


def test_only_long_item_lines_match_individually(spark):
    lines = [generate_text(1, 20), generate_text(2, 30), generate_text(3, 5)]
    docs = documents(spark, ["\n".join(lines), f"zz {lines[0]} zz", lines[2]])
    result = find_contamination(docs, frame(spark, ITEM_SCHEMA, (7, "\n".join(lines))))
    actual = [
        list(map(tuple, matches))
        for matches in collect_ordered_by_id(result, "benchmark_matches")
    ]
    assert actual == [[(0, 7, 55, 0, 55)], [(0, 7, 20, 1, 21)], []]


def test_no_matches_across_document_boundaries_or_with_empty_benchmark(spark):
    words = generate_words(3, 40)
    docs = documents(
        spark, [" ".join(words[:20]), " ".join(words[20:]), *EDGE_CASE_TEXTS]
    ).coalesce(1)
    for items in ([(1, " ".join(words))], []):
        assert_rows_equal(
            drop_contaminated(docs.sort("doc_id"), frame(spark, ITEM_SCHEMA, *items)),
            docs,
        )


def test_query_flags_all_documents_with_verbatim_matches(spark):
    folder = sample_dir("sf0.01")
    items = [row["text"] for row in read_table_rows(folder, "benchmark")]
    docs = read_table_rows(folder, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged = queries.benchmark_leaks(spark, folder).filter("contaminated").collect()
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged}
    assert len(flagged) < 1.2 * len(exact_match_ids)
